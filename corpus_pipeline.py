"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

Every stage is a function of ``(spark, docs, data_dir)`` that works on all rows
its predecessor kept. Its result is stored as Parquet before the next one reads
it, so a lost executor costs one stage at most. All stages but the last return
the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.line_dedup import delete_repeated_blocks
from feedlens.llm.quality_rules import WORD, apply_quality_rules
from feedlens.llm.sentence_pieces import encode_documents
from feedlens.llm.simhash_dedup import simhash_groups
from feedlens.llm.source_mix import mix_sources
from feedlens.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not, repeated rows all stay."""
    return apply_quality_rules(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; a document goes when nothing of it is left.

    Null and empty texts stay as they are, and equal rows with one id count as one document.
    """
    # The operator adds columns, so those of the documents are out of its way in a struct.
    others = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    cut = delete_repeated_blocks(docs.select("doc_id", "text", others.alias("others")))
    left = cut.where((F.col("deleted_lines") == 0) | F.col("text").rlike(WORD))
    columns = {c: F.col("text" if c == "text" else f"others.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        changed = F.when(F.col("deleted_lines") > 0, F.length("text")).otherwise(columns["n_chars"])
        columns["n_chars"] = changed.cast(docs.schema["n_chars"].dataType)
    return left.select(*[value.alias(c) for c, value in columns.items()])


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Every document as ``row``, with a ``key`` that only equal rows share. Keys sort by id, null last."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Hashes pass over nulls, so the columns that are null count too.
    version = F.xxhash64(*columns, *[c.isNull() for c in columns])
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), version.alias("version"))
    return docs.select(key.alias("key"), F.struct(*columns).alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id.

    Null ids come last. Texts without a word, null ones included, are copies of each other.
    """
    rows = keyed_rows(docs)
    groups = simhash_groups(rows.select("key", "row.text"), key="key")
    counted = groups.groupBy("key").agg(F.first("group").alias("group"), F.count("*").alias("times"))
    first = F.col("key") == F.col("group")
    repeats = materialize(counted.where(~first | (F.col("times") > 1)).select("key", first.alias("first")), "rows-repeats")
    # Equal rows that come first in their group are few as a rule; stored, they do not make Spark shuffle all texts.
    equal = materialize(repeats.where("first").select("key"), "rows-equal")
    single = rows.join(repeats.hint("merge"), "key", "left_anti")
    return single.unionByName(rows.join(equal, "key", "left_semi").dropDuplicates(["key"])).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a null source is a source."""
    rows = keyed_rows(docs)
    mixed = mix_sources(rows.select("key", "row.text", "row.source"), key="key")
    taken = mixed.where("copies > 0").select("key", "copies").distinct()
    chosen = rows.join(taken, "key")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the piece ids of their text as ``pieces`` and ``n_pieces``, which replace columns of these names."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the encoded mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
