"""Tail probabilities and test statistics as Column expressions.

The special functions come from Apache Commons Math, which ships with Spark,
called through ``try_reflect`` so they run on the executors. ``reflect`` is
non-deterministic to Catalyst, so these columns belong in projections, never
inside an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _reflect(_BETA, "regularizedBeta", x, a, b)


def erfc(x: Column) -> Column:
    return _reflect(_ERF, "erfc", x)


def student_t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    p = regularized_beta(x, df / F.lit(2.0), F.lit(0.5))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), F.least(F.lit(1.0), p))


def normal_two_sided(z: Column) -> Column:
    """min(1, erfc(z / sqrt 2)): the two-sided normal tail used by the rank test."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z / F.lit(2.0**0.5))))


def welch_columns(
    n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column
) -> dict[str, Column]:
    """t, df and two-sided p-value of Welch's test from per-arm summaries.

    Null when an arm has fewer than two values or both variances are 0.
    """
    s_a = var_a / n_a
    s_b = var_b / n_b
    ok = (n_a >= 2) & (n_b >= 2) & ((var_a > 0) | (var_b > 0))
    t = F.when(ok, (mean_a - mean_b) / F.sqrt(s_a + s_b))
    df = F.when(
        ok,
        (s_a + s_b) * (s_a + s_b)
        / (s_a * s_a / (n_a - F.lit(1)) + s_b * s_b / (n_b - F.lit(1))),
    )
    return {"t": t, "df": df}
