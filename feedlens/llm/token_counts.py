"""Token counts of the fields and sections of documents.

A document is encoded once and whole, as a model reads it. The tokens' byte spans
then follow from their lengths, and an interval join finds the section in which
each token lies. A token that crosses a border goes to one section by a rule, so
the counts of a document's sections add up to its tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's texts are cut before byte pairs are joined.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Where a token that crosses a border belongs: to the section of its first byte,
# of its last byte, or of most of its bytes (the earlier one of equals).
RULES = ("first", "last", "most")
ROWS_PER_BATCH = 20_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    from tiktoken import Encoding

    pairs = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    sizes = np.zeros(max(known.values()) + 1, np.int64)
    for token, rank in known.items():
        sizes[rank] = len(token)
    return Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={}), sizes


def owners(ends: np.ndarray, sizes: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Section of every token. ``ends``, ``sizes``: the tokens' bytes; ``borders``: where each section ends."""
    first = np.searchsorted(borders, ends - sizes, side="right")
    last = np.searchsorted(borders, ends - 1, side="right")
    if rule == "first":
        return first
    if rule == "last":
        return last
    chosen = first.copy()
    for n in np.flatnonzero(first != last):
        cuts = np.clip(borders[first[n] : last[n]], ends[n] - sizes[n], ends[n])
        chosen[n] += np.diff(np.concatenate(([ends[n] - sizes[n]], cuts, [ends[n]]))).argmax()
    return chosen


def count_tokens(
    docs: DataFrame, ranks: bytes, key: str = "doc_id", fields: Sequence[str] = ("text",), rule: str = "first"
) -> DataFrame:
    """Tokens of every section of every document.

    A document is its ``fields``, joined by line ends; a section is one line of
    one field, with its line end. Returns ``key``, ``field``, ``section`` (from 0
    in each field), ``n_bytes`` and ``n_tokens``. A null field has no section and
    no bytes, an empty one has one section. Repeated rows are counted each, and
    an empty table gives an empty result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    slim = docs.select(F.col(f"`{key}`").alias("key"), *[F.col(f"`{f}`").cast("string").alias(f"f{n}") for n, f in enumerate(fields)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, token_sizes = _encoding(shared.value)
        for batch in batches:
            rows, waiting = [], 0
            for n in range(batch.num_rows):
                parts = [(f, batch.column(f + 1)[n].as_py()) for f in range(len(fields))]
                parts = [(f, text.split("\n")) for f, text in parts if text is not None]
                lines = [(f, s, line) for f, texts in parts for s, line in enumerate(texts)]
                if not lines:
                    continue
                sizes = np.array([len(line.encode("utf-8", "replace")) + 1 for _, _, line in lines])
                sizes[-1] -= 1
                tokens = token_sizes[encoding.encode_ordinary("\n".join(line for _, _, line in lines))]
                owner = owners(np.cumsum(tokens), tokens, np.cumsum(sizes), rule)
                rows.append((n, lines, sizes, np.bincount(owner, minlength=len(lines))))
                waiting += len(lines)
                if waiting >= ROWS_PER_BATCH:
                    yield _sections(batch, rows, fields)
                    rows, waiting = [], 0
            if rows:
                yield _sections(batch, rows, fields)

    kind = slim.schema["key"].dataType.simpleString()
    counted = slim.mapInArrow(count, f"key {kind}, field string, section int, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "field", "section", "n_bytes", "n_tokens")


def _sections(batch: pa.RecordBatch, rows: list, fields: Sequence[str]) -> pa.RecordBatch:
    lines = [line for _, found, _, _ in rows for line in found]
    at = np.repeat([n for n, *_ in rows], [len(found) for _, found, _, _ in rows])
    columns = {
        "key": batch.column(0).take(pa.array(at)),
        "field": pa.array([fields[f] for f, _, _ in lines], pa.string()),
        "section": pa.array([s for _, s, _ in lines], pa.int32()),
        "n_bytes": pa.array(np.concatenate([sizes for _, _, sizes, _ in rows]), pa.int64()),
        "n_tokens": pa.array(np.concatenate([counts for *_, counts in rows]), pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default the multilingual byte-pair ranks in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that each line of every document takes, with the source line that heads it in training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return count_tokens(docs, read_ranks(), fields=("source", "text"))
