"""Simulated experiments: users dealt into two halves, one of which likes more.

Users with the same likes and views are interchangeable, so they are simulated
together and leave as counts: how many users of a half ended with which figures.
Every draw is seeded from the figures of its users, so that the same seed gives
the same experiments on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

# Equal users and replicates that are drawn at once, and sets of equal users that a task holds.
USERS = 1000
REPLICATE_BLOCK = 50
TASK_SETS = 2000

SIMULATED = "lift_percent int, replicate int, half int, bucket int, likes long, views long, users long"


def _experiments(replicates: int, buckets: int, seed: int):
    """applyInPandas body: one block of replicates of one lift over some of the users."""

    def run(key, sets):
        _, lift, block = (int(k) for k in key)
        first = block * REPLICATE_BLOCK
        reps = min(REPLICATE_BLOCK, replicates - first)
        row = np.arange(reps)[:, None]
        cells = reps * 2 * buckets
        totals = np.zeros((3, cells), np.int64)
        found = []
        for likes, views, part, users in sets[["likes", "views", "part", "users"]].itertuples(index=False):
            random = np.random.default_rng([seed, likes, views, part, lift, block])
            # One number says both the half and the bucket within it.
            place = random.integers(0, 2 * buckets, (reps, users))
            half = place // buckets
            gained = random.poisson(likes * lift / 100, (reps, users)) * half
            cell = (row * 2 * buckets + place).ravel()
            size = np.bincount(cell, minlength=cells)
            extra = np.bincount(cell, weights=gained.ravel(), minlength=cells).astype(np.int64)
            totals += np.stack([size * likes + extra, size * views, size])
            most = int(gained.max()) + 1
            same, count = np.unique((row * 2 + half) * most + gained, return_counts=True)
            found.append(np.stack([same // most // 2, same // most % 2, np.full(len(same), -1), likes + same % most, np.full(len(same), views), count]))
        at = np.arange(cells)
        found.append(np.stack([at // (2 * buckets), at // buckets % 2, at % buckets, *totals]))
        out = pd.DataFrame(np.concatenate(found, axis=1).T, columns=["replicate", "half", "bucket", "likes", "views", "users"])
        out["replicate"] += first + 1
        out.insert(0, "lift_percent", lift)
        return out

    return run


def simulate_lifts(units: DataFrame, lifts: Sequence[int], replicates: int, buckets: int = 50, seed: int = 0) -> DataFrame:
    """Experiments in which the users of half 1 get ``Poisson(likes * lift / 100)`` more likes.

    ``units`` has a row per user with ``likes`` and ``views``. For each lift and
    replicate every user falls into half 0 or 1 and into one of its ``buckets``,
    all equally likely. Rows with ``bucket`` -1 count the users of a half that
    ended with these likes and views; the others are the totals of one bucket.
    Both kinds may come in several rows, to be added up.
    """
    equal = units.groupBy("likes", "views").agg(F.count(F.lit(1)).alias("all"))
    # Many equal users are drawn in several parts.
    part = F.explode(F.sequence(F.lit(0), F.floor((F.col("all") - 1) / USERS).cast("int"))).alias("part")
    sets = equal.select("likes", "views", "all", part).withColumn("users", F.least(F.lit(USERS), F.col("all") - F.col("part") * USERS))
    sets = materialize(sets.drop("all"), "equal-users")
    tasks = max(1, math.ceil(sets.count() / TASK_SETS))
    work = sets.select(
        "*", F.pmod(F.xxhash64("likes", "views", "part"), F.lit(tasks)).alias("task"), F.explode(F.array(*map(F.lit, lifts))).alias("lift")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit((replicates - 1) // REPLICATE_BLOCK))).alias("block"))
    keys = ["task", "lift", "block"]
    # A few small rows stand for much work, so they are dealt over all cores whatever their size.
    spread = work.repartition(3 * units.sparkSession.sparkContext.defaultParallelism, *keys)
    return spread.groupBy(*keys).applyInPandas(_experiments(replicates, buckets, seed), SIMULATED)
