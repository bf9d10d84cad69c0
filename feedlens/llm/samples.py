"""Bounded samples of labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import uniform_hash


def thinned(table: DataFrame, key: str, rows: int) -> DataFrame:
    """Rows of ``table`` whose ``key`` hashes below a threshold: about ``rows`` and a fifth more.

    What is left can be ordered and cut to ``rows`` in one task at any size of the
    table. Rows that share a key stay together, and a small table stays whole.
    """
    return table.where(uniform_hash(F.col(f"`{key}`")) < 1.2 * rows / max(1, table.count()))
