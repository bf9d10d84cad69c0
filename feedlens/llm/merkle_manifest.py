"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every document.

Each source is a tree over its documents, and the roots of the sources are the
leaves of one more tree. Every node is labelled with the interval of leaf ranks
that it covers. A node's parent is the one node of the level above whose interval
contains it, found by a join on the level's bucket of ranks, and its siblings are
what the parent's interval holds beside its own. Proofs are handed down from the
root, so a leaf is joined once and its ancestors are joined among themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.joins import join_small
from feedlens.session import materialize

# Nodes that share a parent.
FAN_OUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(columns: dict[str, Column] | None = None) -> Column:
    """Digest of a document's fields, each with its length so that no two documents read alike.

    ``columns`` replaces some of ``LEAF_COLUMNS`` by another expression.
    """
    fields = [(columns or {}).get(c, F.col(f"`{c}`")).cast("string") for c in LEAF_COLUMNS]
    return digest(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields])


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``rank`` in the ``tree``, from 0, and the tree's number of leaves as ``total``.

    Rows are sorted over all tasks. The few runs that trees form in the sorted
    parts say how many leaves come before each, so no tree is ranked in one task.
    """
    placed = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()), "merkle-leaves")
    # The upper bits of the id number the part, the lower ones count its rows.
    placed = placed.withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("start"), F.count("*").alias("rows"))
    before = "sum(rows) OVER (PARTITION BY tree ORDER BY part) - rows"
    runs = materialize(runs.select("tree", "part", "start", F.expr(before).alias("offset"), F.expr("sum(rows) OVER (PARTITION BY tree)").alias("total")), "merkle-runs")
    ranked = join_small(placed, runs, ["tree", "part"])
    return ranked.withColumn("rank", F.col("place") - F.col("start") + F.col("offset")).drop("place", "part", "start", "offset")


def _levels(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """The nodes of every level of every tree, leaves first.

    ``leaves`` has ``tree``, ``hash`` and the columns to order by; other columns stay.
    Nodes have ``low`` and ``high``, the interval of leaf ranks they cover, and above
    the leaves also the digests of their ``children``.
    """
    ranked = _ranked(leaves, order).withColumnRenamed("rank", "low").withColumn("high", F.col("low"))
    levels, size = [materialize(ranked, "merkle-ranked")], 1
    largest = levels[0].agg(F.max("total")).first()[0] or 0
    while size < largest:
        size *= FAN_OUT
        # A tree ends on the level where it has a single node.
        grouped = levels[-1].where(F.col("total") > size // FAN_OUT).groupBy("tree", "total", F.expr(f"low div {size}").alias("bucket"))
        children = F.sort_array(F.collect_list(F.struct("low", "high", "hash")))
        nodes = grouped.agg(F.min("low").alias("low"), F.max("high").alias("high"), children.alias("children")).drop("bucket")
        levels.append(materialize(nodes.withColumn("hash", digest(F.array_join("children.hash", ""))), "merkle-level"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``hash`` of each tree's topmost node."""
    tops = [nodes.where(F.col("total") <= FAN_OUT**level).select("tree", "hash") for level, nodes in enumerate(levels)]
    return reduce(DataFrame.unionByName, tops)


def _with_proofs(levels: list[DataFrame], beyond: DataFrame | None = None) -> DataFrame:
    """The leaves with the ``top`` digest of their tree, the ``root`` and their ``proof``.

    ``beyond`` continues the proofs above the trees: it has ``tree`` and, for the
    tree's top, ``root`` and ``proof``.
    """
    above = None
    for level, nodes in reversed(list(enumerate(levels))):
        size = FAN_OUT**level
        found = nodes.where(F.col("total") <= size).withColumn("top", F.col("hash"))
        if beyond is None:
            found = found.withColumn("root", F.col("hash")).withColumn("proof", F.array().cast(STEP))
        else:
            found = found.join(beyond, "tree")
        if above is not None:
            parents = above.select(
                F.col("tree").alias("p_tree"), F.col("low").alias("p_low"), F.col("high").alias("p_high"),
                F.col("children").alias("family"), "top", "root", F.col("proof").alias("p_proof"),
            )
            # Both stand in the same bucket of ranks of the upper level, and the parent's interval contains the node's.
            same_bucket = F.expr(f"low div {size * FAN_OUT} = p_low div {size * FAN_OUT}")
            inside = F.expr("p_low <= low and high <= p_high")
            joined = nodes.where(F.col("total") > size).join(parents.hint("merge"), (F.col("tree") == F.col("p_tree")) & same_bucket & inside)
            before = F.filter("family", lambda other: other["high"] < F.col("low"))["hash"]
            after = F.filter("family", lambda other: other["low"] > F.col("high"))["hash"]
            step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            joined = joined.withColumn("proof", F.concat(F.array(step), F.col("p_proof")))
            found = found.unionByName(joined.drop("p_tree", "p_low", "p_high", "family", "p_proof"))
        above = found
    return above


def build_manifest(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``rank``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``docs`` has ``LEAF_COLUMNS``; those named in ``keep`` are carried along, under
    names that the manifest does not use itself. Documents are ranked by id within
    their source, null first; rows that share an id are ordered by their digest, and
    equal rows are leaves of their own. A null source is a source, ordered first.
    ``proof`` holds, level by level from the leaf to the root, the digests before and
    after the node in its group of at most 16. An empty table has an empty manifest.
    """
    # Sources compare by their bytes; the flag puts the null one first and lets it be joined.
    tree = F.struct(F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("name"))
    kept = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in keep or []])
    leaves = docs.select(tree.alias("tree"), "doc_id", "source", leaf_digest().alias("hash"), kept.alias("kept"))
    levels = _levels(leaves, ["doc_id", "hash"])
    # The tops of the sources are the leaves of one more tree.
    sources = _levels(_tops(levels).select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "hash"), ["source"])
    tops = _with_proofs(sources).select(F.col("source").alias("tree"), "root", "proof")
    columns = [F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", "proof", *[f"kept.`{c}`" for c in keep or []]]
    proven = _with_proofs(levels, materialize(tops, "merkle-sources"))
    return proven.select("doc_id", "source", F.col("low").alias("rank"), *columns)


def proof_text(proof: str | Column) -> Column:
    """All sibling digests of a proof in a row, from the leaf's level to the root's."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to; equals the manifest's root if the document is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: digest(step["before"], node, step["after"]))
