"""Two-sample tests as aggregations: Welch's t-test and the Mann-Whitney U test.

Both reduce the data on the executors to a few numbers per comparison. The
first sample (``a``) is the control, so ``t > 0`` means the treatment is lower.
``by`` runs one test per key in the same job (per replicate, plan, pair...).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.stats import normal_two_sided, student_t_two_sided, welch_columns
from feedlens.operators.ranks import counts_across_ranges, running_counts


def _arm(group_col: str, arm) -> Column:
    if isinstance(arm, Column):
        return F.col(group_col) == arm
    if isinstance(arm, str) and arm in ("control", "treatment"):
        return F.col(group_col) == F.lit(arm)
    return F.col(group_col) == F.lit(arm)


def welch_from_summaries(sa: DataFrame, sb: DataFrame, by: list[str]) -> DataFrame:
    """Welch's test from per-key summaries of two samples (columns n, mean, var)."""
    a = sa.select(*by, F.col("n").alias("n_a"), F.col("mean").alias("mean_a"), F.col("var").alias("var_a"))
    b = sb.select(*by, F.col("n").alias("n_b"), F.col("mean").alias("mean_b"), F.col("var").alias("var_b"))
    if by:
        return _welch_finish(a.join(b, by, "full"), by)
    joined = a.withColumn("_all", F.lit(0)).join(b.withColumn("_all", F.lit(0)), "_all", "full")
    return _welch_finish(joined, by)


def _welch_finish(df: DataFrame, by: list[str]) -> DataFrame:
    df = df.withColumn("n_a", F.coalesce(F.col("n_a"), F.lit(0)).cast("long")).withColumn(
        "n_b", F.coalesce(F.col("n_b"), F.lit(0)).cast("long")
    )
    cols = welch_columns(
        F.col("n_a").cast("double"), F.col("mean_a"), F.col("var_a"),
        F.col("n_b").cast("double"), F.col("mean_b"), F.col("var_b"),
    )
    out = df.withColumn("t", cols["t"]).withColumn("df", cols["df"])
    out = out.withColumn("pvalue", student_t_two_sided(F.col("t"), F.col("df")))
    return out.select(*by, "n_a", "n_b", "mean_a", "mean_b", "t", "df", "pvalue")


def welch_ttest(df: DataFrame, value: str, group_col: str, a, b, by: list[str] | None = None) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value`` between arms ``a`` and ``b``.

    Null and NaN values are skipped; ``n_a``/``n_b`` count the values used.
    t, df and pvalue are null when an arm has fewer than two values or both
    variances are 0. One row per ``by`` key (one row overall without keys).
    """
    by = list(by or [])
    v = F.col(value).cast("double")
    v = F.when(~F.isnan(v), v)
    in_a, in_b = _arm(group_col, a), _arm(group_col, b)
    va, vb = F.when(in_a, v), F.when(in_b, v)
    agg = [
        F.count(va).alias("n_a"), F.avg(va).alias("mean_a"), F.var_samp(va).alias("var_a"),
        F.count(vb).alias("n_b"), F.avg(vb).alias("mean_b"), F.var_samp(vb).alias("var_b"),
    ]
    grouped = df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
    return _welch_finish(grouped, by)


def mann_whitney(
    df: DataFrame, value: str, group_col: str, a, b, by: list[str] | None = None, ranges: int = 64
) -> DataFrame:
    """Two-sided Mann-Whitney U test with tie and continuity corrections.

    Values are ranked in ``ranges`` value ranges (see ``ranks.running_counts``),
    so neither all values nor those of one key meet in one task.

    A value seen ``k`` times after ``c`` smaller values has mid-rank
    ``c + (k + 1) / 2``; ``u = R_a - n_a(n_a + 1)/2``;
    ``sigma^2 = n_a n_b / 12 * (N + 1 - sum(k^3 - k) / (N (N - 1)))``;
    ``z = (|u - n_a n_b / 2| - 0.5) / sigma``; ``p = min(1, erfc(z / sqrt 2))``.
    """
    keys = list(by or [])
    by = keys or ["_all"]
    v = F.col(value).cast("double")
    in_a, in_b = _arm(group_col, a), _arm(group_col, b)
    rows = df.where(v.isNotNull() & ~F.isnan(v) & (in_a | in_b))
    if not keys:
        rows = rows.withColumn("_all", F.lit(0))
    rows = rows.select(*by, v.alias("v"), in_a.alias("_is_a"))
    distinct = rows.groupBy(*by, "v").agg(
        F.count_if(F.col("_is_a")).cast("double").alias("ca"),
        F.count_if(~F.col("_is_a")).cast("double").alias("cb"),
    ).withColumn("k", F.col("ca") + F.col("cb"))

    stats = _rank_sums(running_counts(distinct, by, constant_key=not keys, ranges=ranges), by)
    if not keys:
        one = df.sparkSession.range(1).select(F.lit(0).alias("_all"))
        stats = one.join(stats, "_all", "left")
    return _mann_whitney_finish(stats, keys)


def _rank_sums(counted: DataFrame, by: list[str]) -> DataFrame:
    """Sizes, rank sum of the first sample and tie term per key, from values with running counts."""
    midrank = F.col("before") + (F.col("k") + F.lit(1.0)) / F.lit(2.0)
    return counted.groupBy(*by).agg(
        F.sum("ca").alias("n_a"),
        F.sum("cb").alias("n_b"),
        F.sum(F.col("ca") * midrank).alias("r_a"),
        F.sum(F.col("k") * F.col("k") * F.col("k") - F.col("k")).alias("ties"),
    )


def mann_whitney_from_counts(cut: DataFrame, by: list[str]) -> DataFrame:
    """``mann_whitney`` per key from counted values.

    ``cut`` has one row per key and value ``v``: how often each sample holds it
    (``ca`` and ``cb``), and its ``range`` as in ``ranks.counts_across_ranges``.
    """
    counts = cut.withColumn("ca", F.col("ca").cast("double")).withColumn("cb", F.col("cb").cast("double"))
    counted = counts_across_ranges(counts.withColumn("k", F.col("ca") + F.col("cb")), by)
    return _mann_whitney_finish(_rank_sums(counted, by), by)


def _mann_whitney_finish(stats: DataFrame, by: list[str]) -> DataFrame:
    na = F.coalesce(F.col("n_a"), F.lit(0.0))
    nb = F.coalesce(F.col("n_b"), F.lit(0.0))
    n = na + nb
    ok = (na > 0) & (nb > 0)
    u = F.when(ok, F.col("r_a") - na * (na + F.lit(1.0)) / F.lit(2.0))
    tie_term = F.when(n > 1, F.col("ties") / (n * (n - F.lit(1.0)))).otherwise(F.lit(0.0))
    sigma = F.sqrt(na * nb / F.lit(12.0) * (n + F.lit(1.0) - tie_term))
    out = stats.withColumn("u", u).withColumn("_sigma", F.when(ok, sigma))
    z = F.when(F.col("_sigma") > 0, (F.abs(F.col("u") - na * nb / F.lit(2.0)) - F.lit(0.5)) / F.col("_sigma"))
    out = out.withColumn("z", z).withColumn("u", F.when(F.col("_sigma") > 0, F.col("u")))
    out = out.withColumn("pvalue", normal_two_sided(F.col("z")))
    return out.select(
        *by, na.cast("long").alias("n_a"), nb.cast("long").alias("n_b"), "u", "z", "pvalue"
    )
