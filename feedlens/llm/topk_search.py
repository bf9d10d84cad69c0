"""Exact top-k search by inner product, with ball trees and a shared score to beat.

Vectors are dealt into shards by a hash of their id, and the ball tree of every
shard is built once and stored. A task holds one tree at a time and lets the
queries stream past it, node by node in the order of the highest inner product
that a query may still find there. A node is left out for every query that
already has k better scores.

The search runs twice. First each query searches one shard, whose k-th score is a
lower bound for the whole table. That score then goes with the query to all the
others, so they start by leaving out what cannot make the result.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.session import materialize

# Vectors of one tree, and of one of its leaves.
SHARD_ROWS = 4096
LEAF_ROWS = 128
MOST_TASKS = 20_000

TREE = "dimensions int, shard int, tree binary"
FOUND = "query_id long, id long, score double"


class BallTree(NamedTuple):
    """Vectors in the order of the leaves, and per node its rows, its ball and its left child.

    The right child follows the left, and a leaf has child 0.
    """

    points: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    size: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child: np.ndarray

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self._asdict())
        return out.getvalue()

    @classmethod
    def load(cls, stored: bytes) -> BallTree:
        with np.load(io.BytesIO(stored)) as arrays:
            return cls(**{name: arrays[name] for name in cls._fields})


def ball_tree(points: np.ndarray, ids: np.ndarray) -> BallTree:
    """The tree of these vectors.

    A node is cut at the median of the direction in which its two farthest
    points lie, so equal points still divide into halves.
    """
    order = np.arange(len(points))
    nodes, waiting = [(0, len(points), None, 0.0, 0)], [0]
    while waiting:
        at = waiting.pop()
        first, size, *_ = nodes[at]
        rows = order[first : first + size]
        own = points[rows]
        centre = own.mean(axis=0)
        away = ((own - centre) ** 2).sum(axis=1)
        child = 0
        if size > LEAF_ROWS:
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            half = size // 2
            order[first : first + size] = rows[np.argpartition(own @ (one - other), half)]
            child = len(nodes)
            waiting += [child, child + 1]
            nodes += [(first, half, None, 0.0, 0), (first + half, size - half, None, 0.0, 0)]
        nodes[at] = (first, size, centre, float(np.sqrt(away.max())), child)
    return BallTree(points[order], ids[order], *(np.array(column) for column in zip(*nodes)))


def search_tree(
    tree: BallTree, queries: np.ndarray, query_ids: np.ndarray, beat: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best points with a score of at least ``beat``: query row, id and score.

    Equal scores go to the smaller id, and a point never answers its own id.
    """
    lengths = np.sqrt((queries**2).sum(axis=1))
    beat = beat.copy()
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def bound(node: int, rows: np.ndarray) -> np.ndarray:
        value = queries[rows] @ tree.centre[node] + lengths[rows] * tree.radius[node]
        return value + 1e-9 * (1 + np.abs(value))

    everyone = np.arange(len(queries))
    heap = [(0.0, 0, everyone, bound(0, everyone))] if len(queries) else []
    while heap:
        _, node, rows, reach = heapq.heappop(heap)
        rows = rows[reach >= beat[rows]]
        if not len(rows):
            continue
        child = int(tree.child[node])
        if child:
            for side in (child, child + 1):
                reach = bound(side, rows)
                heapq.heappush(heap, (-float(reach.max()), side, rows, reach))
            continue
        members = slice(tree.first[node], tree.first[node] + tree.size[node])
        ids = tree.ids[members]
        scores = queries[rows] @ tree.points[members].T
        hit, column = np.nonzero((scores >= beat[rows, None]) & (query_ids[rows, None] != ids))
        who = np.concatenate((best[0], rows[hit]))
        found = np.concatenate((best[1], ids[column]))
        value = np.concatenate((best[2], scores[hit, column]))
        order = np.lexsort((found, -value, who))
        who, found, value = who[order], found[order], value[order]
        start = np.searchsorted(who, who)
        keep = np.arange(len(who)) - start < k
        last = np.arange(len(who)) - start == k - 1
        beat[who[last]] = np.maximum(beat[who[last]], value[last])
        best = (who[keep], found[keep], value[keep])
    return best


def _plant(key, shard):
    """applyInPandas body: the stored tree of one shard."""
    tree = ball_tree(np.stack(shard["vector"]), shard["id"].to_numpy(np.int64))
    return pd.DataFrame({"dimensions": [key[0]], "shard": [key[1]], "tree": [tree.dump()]})


def _search(trees: DataFrame, queries: DataFrame, shards: int, k: int) -> DataFrame:
    """The best answers of each query in each shard it is sent to."""

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tree = None, None
        for batch in batches:
            for key, rows in batch.groupby(["dimensions", "shard"]):
                if key != held:
                    # A shard may have no vectors of this length, and then no tree.
                    held, tree = key, None
                planted = rows["tree"].notna()
                if planted.any():
                    tree = BallTree.load(rows["tree"][planted].iloc[0])
                asked = rows[~planted]
                if tree is None or asked.empty:
                    continue
                query_ids = asked["id"].to_numpy(np.int64)
                who, ids, scores = search_tree(tree, np.stack(asked["vector"]), query_ids, asked["beat"].to_numpy(float), k)
                yield pd.DataFrame({"query_id": query_ids[who], "id": ids, "score": scores})

    # Each tree comes before its queries. Several partitions for each shard keep most shards apart.
    together = trees.unionByName(queries, allowMissingColumns=True).repartition(min(3 * shards, MOST_TASKS), "dimensions", "shard")
    return together.sortWithinPartitions("dimensions", "shard", F.col("tree").isNull()).mapInPandas(answers, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the
    smaller id, and a query never finds its own id. Rows whose id or vector is
    null, or whose vector holds a null or a number that is not finite, take no
    part. Of rows that share an id the one with the largest vector counts.
    Vectors only meet others of their length. With fewer than ``k`` others a
    query gets them all. Scores of whole numbers are exact below 2**53.
    """
    value = F.col(f"`{vector}`").cast("array<double>")
    whole = value.isNotNull() & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = vectors.where(F.col(f"`{key}`").isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col(f"`{key}`").cast("long").alias("id"), value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = materialize(clean.groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks")), "topk-vectors")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    placed = rows.withColumn("dimensions", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    trees = materialize(placed.groupBy("dimensions", "shard").applyInPandas(_plant, TREE), "topk-trees")
    asked = placed.where("asks").select("dimensions", "shard", "id", "vector")
    # The first search looks into the query's own shard only.
    first = materialize(_best(_search(trees, asked.withColumn("beat", F.lit(float("-inf"))), shards, k), k), "topk-first")
    bar = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("beat"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))).alias("shard")
    again = asked.join(bar, "id", "left").select(
        "dimensions", others, "id", "vector", F.coalesce("beat", F.lit(float("-inf"))).alias("beat")
    )
    found = first.select("query_id", "id", "score").unionByName(_search(trees, again, shards, k))
    return _best(found, k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest whole-number inner product for every fiftieth one."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(finite).select("vec_id", scaled.alias("vector"))
    return top_k(rows, F.col("vec_id") % 50 == 0, key="vec_id").select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score")
    )
