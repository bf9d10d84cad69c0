"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Two fingerprints that differ in three bits meet half way: at a value one bit from
the one and two bits from the other. So every fingerprint emits the values around
it, and one shuffle on those values brings close fingerprints together. The three
bits change the parity, so only fingerprints of even parity need to emit values
two bits away, and the others emit those one bit away.

At most 65 fingerprints lie within one bit of a value and 2,081 within two,
however many documents share them. In each meeting all members link to one of
them, so links grow with the fingerprints and not with the pairs.

Fingerprints without any neighbour emit nothing: three bits touch at most three
of the eight bytes, so a neighbour agrees on the other five, which a grouping by
five bytes rules out at a fraction of the cost. The others flip only bits that
differ within one of their groups, as those alone can lead to a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))]))
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (a signed long holding the 64 bits) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["key", "fingerprint"])

    slim = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return slim.mapInArrow(run, f"key {slim.schema['key'].dataType.simpleString()}, fingerprint long")


def _possible_neighbours(prints: DataFrame) -> DataFrame:
    """Fingerprints that agree with another one on five of the eight bytes, and the bits ``free`` in which a neighbour may differ."""
    masks = []
    for erased in combinations(range(8), MAX_DISTANCE):
        kept = bytes(0 if byte in erased else 0xFF for byte in range(8))
        bits = F.lit(int.from_bytes(kept, "big", signed=True)).cast("long")
        masks.append(F.struct(F.lit(len(masks)).alias("n"), bits.alias("bits")))
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.repartition(tasks, "fingerprint").select("fingerprint", F.explode(F.array(*masks)).alias("mask"))
    keyed = spread.select("fingerprint", F.col("mask.n").alias("n"), F.col("fingerprint").bitwiseAND(F.col("mask.bits")).alias("part"))
    # Members learn the varied bits where they meet, as finding them again would shuffle every fingerprint under every mask once more.
    group = Window.partitionBy("n", "part")
    varied = F.bit_or("fingerprint").over(group).bitwiseXOR(F.bit_and("fingerprint").over(group))
    met = keyed.select("fingerprint", varied.alias("varied"), F.count(F.lit(1)).over(group).alias("members"))
    # Two members differ in exactly the varied bits.
    close = (F.col("members") > 2) | (F.bit_count("varied") <= MAX_DISTANCE)
    return met.where("varied <> 0").where(close).groupBy("fingerprint").agg(F.bit_or("varied").alias("free"))


def _flip(value: Column, bit: Column) -> Column:
    return value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints at most three bits apart.

    The links join the same fingerprints into components as all such pairs
    would, with one link per member of each meeting.
    """
    near = materialize(_possible_neighbours(prints), "simhash-near")
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("free", bit) == 1)
    one = near.select("fingerprint", bits.alias("bits")).select("fingerprint", "bits", F.explode("bits").alias("i")).withColumn(
        "value", _flip(F.col("fingerprint"), F.col("i"))
    )
    within_one = one.select("value", "fingerprint").unionByName(near.select(F.col("fingerprint").alias("value"), "fingerprint"))
    hosts = within_one.groupBy("value").agg(F.min("fingerprint").alias("host"))
    even = one.where(F.bit_count("fingerprint") % 2 == 0)
    two = even.select("fingerprint", "value", F.explode(F.filter("bits", lambda bit: bit > F.col("i"))).alias("j")).select(
        _flip(F.col("value"), F.col("j")).alias("value"), "fingerprint"
    )
    # Spark judges the size of ``hosts`` by its input, which exploding has outgrown, so it must not send it to all tasks.
    met = within_one.unionByName(two).join(hosts.hint("merge"), "value").where("fingerprint <> host")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("host"))) <= MAX_DISTANCE
    return met.where(close).select(F.col("fingerprint").alias("a"), F.col("host").alias("b")).distinct()


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: ``key``, ``fingerprint`` (long) and ``group``,
    the smallest key among all documents reachable over links of at most three
    differing bits. Null and empty texts have the fingerprint zero and are linked
    like any other; repeated rows get equal results; an empty table gives an
    empty result. Other columns are left out.
    """
    marked = materialize(fingerprints(docs, key, text, shingle_words), "simhash-prints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "simhash-distinct")
    linked = connected_components(fingerprint_links(prints.select("fingerprint")))
    placed = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    groups = placed.groupBy("component").agg(F.min("first").alias("group"))
    # Stored, so that Spark can split a fingerprint that many documents share when it joins them.
    named = materialize(placed.join(groups, "component").select("fingerprint", "group"), "simhash-groups")
    return marked.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "group")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return simhash_groups(docs).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("group").alias("component_id"),
    )
