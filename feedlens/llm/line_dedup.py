"""Delete passages that a document shares with an earlier one, line by line.

Documents that overlap are found through hashes of what is rare: lines that their
first holder has once, and passages, the shortest runs of lines with enough words.
Each points to one place in the earliest document that holds it, so a document
meets as many earlier ones as it has lines at most, however many share a passage,
and no document is copied to the others.

Each pair is aligned as a patience diff does. Equal lines in a row are a block, and
the longest chain of blocks that rises in both documents is kept. Where blocks of the
chain adjoin in the later document, only the earlier one has lines between them, and
they count as one. A block outside the chain has moved and counts on its own. Blocks
of enough words are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import count

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Shorter common blocks are headings, phrases and notices that belong to their text.
MIN_BLOCK_WORDS = 20


def rising_chain(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``pairs``, sorted by the first number, whose second numbers rise."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for n, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        if pile:
            before[n] = last[pile - 1]
        tops[pile : pile + 1] = [value]
        last[pile : pile + 1] = [n]
    chain, n = [], last[-1] if last else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def aligned_lines(points: set[tuple[int, int]], words: dict[int, int], min_words: int = MIN_BLOCK_WORDS) -> set[int]:
    """Lines of the later document to delete, given pairs of equal lines in the later and in the earlier one."""
    blocks = []
    for start, place in sorted(points):
        if (start - 1, place - 1) not in points:
            end = start
            while (end + 1, place + 1 + end - start) in points:
                end += 1
            blocks.append((start, place, end))
    ends = {(start, place): end for start, place, end in blocks}
    in_order = {n for start, place in rising_chain(sorted(ends)) for n in range(start, ends[start, place] + 1)}
    stretches = [(start, end) for start, _, end in blocks]
    stretches += [(n, next(m for m in count(n) if m + 1 not in in_order)) for n in in_order if n - 1 not in in_order]
    return {n for start, end in stretches if sum(words[m] for m in range(start, end + 1)) >= min_words for n in range(start, end + 1)}


def shortest_passages(shared: list[dict], min_words: int = MIN_BLOCK_WORDS) -> list[tuple[bytes, int, int]]:
    """Hash, first and last line of the shortest passages of ``min_words`` that start or end at each line.

    Only lines that other documents hold too are given, so passages end where one is missing.
    """
    lines = sorted((p["nth"], line["words"], line["line"], line["check"]) for line in shared for p in line["places"])
    spans, begin, start, total = set(), 0, 0, 0
    for end, (nth, words, _, _) in enumerate(lines):
        if end and nth != lines[end - 1][0] + 1:
            begin, start, total = end, end, 0
        total += words
        while start <= end and total >= min_words:
            spans.add((start, end))
            total -= lines[start][1]
            start += 1
        if start > begin:
            spans.add((start - 1, end))
    marks = [b"%d,%d;" % line[2:] for line in lines]
    return [(xxhash.xxh3_128_digest(b"".join(marks[a : b + 1])), lines[a][0], lines[b][0]) for a, b in sorted(spans)]


def repeated_lines(shared: list[dict], passages: list[dict], min_words: int = MIN_BLOCK_WORDS) -> list[int]:
    """Places of the lines to delete from a document.

    ``shared`` are the lines it has in common with others, and ``passages`` the runs
    of them that an earlier document holds in one piece. Both name that document and
    a place in it.
    """
    words = {place["nth"]: line["words"] for line in shared for place in line["places"]}
    at = {place["nth"]: place["at"] for line in shared for place in line["places"]}
    partners = defaultdict(set)
    for line in shared:
        if line["first"] is not None and line["first_place"] is not None:
            partners[line["first"]].update((p["nth"], line["first_place"]) for p in line["places"])
    for passage in passages:
        start = passage["start"]
        partners[passage["holder"]].update((n, passage["place"] + n - start) for n in range(start, passage["end"] + 1))
    deleted = set().union(*[aligned_lines(points, words, min_words) for points in partners.values()])
    return sorted(at[n] for n in deleted)


def delete_repeated_blocks(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """``docs`` without the passages that an earlier document holds.

    The order is that of ``key``, null first; rows that share a key are ordered
    by a hash of their text, and equal rows are one document. Lines are equal
    when they match without surrounding white space. All rows and columns stay;
    only ``text`` changes, and a copy of an earlier document keeps an empty text.
    Null and empty texts stay as they are. Two columns are added after the others:
    ``deleted_lines`` and ``deleted_words``, which replace columns of that name.
    """
    doc = F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("version"))
    pieces = F.transform(
        F.split(F.col(f"`{text}`"), "\n"), lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(" \t\r\x0b\f")).alias("line"))
    )
    lines = docs.select(doc.alias("doc"), F.posexplode(F.filter(pieces, lambda p: p["line"] != "")).alias("nth", "piece"))
    line = F.col("piece.line")
    held = materialize(
        lines.select(
            "doc",
            F.xxhash64(line).alias("line"),
            F.crc32(line).alias("check"),
            F.regexp_count(line, F.lit(WORD)).alias("words"),
            F.struct("nth", "piece.at").alias("place"),
        )
        .groupBy("line", "check", "words", "doc")
        .agg(F.collect_set("place").alias("places")),
        "lines-held",
    )
    once = F.when(F.size("places") == 1, F.col("places")[0]["nth"]).alias("place")
    first = materialize(
        held.groupBy("line", "check")
        .agg(F.min(F.struct("doc", once)).alias("first"), F.count("*").alias("documents"))
        .where("documents > 1")
        .select("line", "check", F.col("first.doc").alias("first_doc"), F.col("first.place").alias("first_place")),
        "lines-first",
    )
    later = ~F.col("doc").eqNullSafe(F.col("first_doc"))
    met = F.struct(
        "line", "check", "words", "places",
        F.when(later, F.xxhash64("first_doc")).alias("first"), F.when(later, F.col("first_place")).alias("first_place"),
    )
    shared = materialize(
        held.join(first, ["line", "check"]).groupBy("doc").agg(F.collect_list(met).alias("shared"), F.max(later).alias("later")),
        "lines-shared",
    )

    @F.pandas_udf("array<struct<hash binary, start int, end int>>")
    def passages_of(shared: pd.Series) -> pd.Series:
        return shared.map(lambda lines: shortest_passages(list(lines), min_words))

    passages = materialize(shared.select("doc", F.explode(passages_of("shared")).alias("passage")).select("doc", "passage.*"), "lines-passages")
    holders = materialize(
        passages.groupBy("hash").agg(F.min(F.struct("doc", "start")).alias("first"), F.max("doc").alias("last")).where(~F.col("first.doc").eqNullSafe(F.col("last"))),
        "lines-holders",
    ).select("hash", F.col("first.doc").alias("holder"), F.col("first.start").alias("place"))
    # These tables grow with the documents, so they are never sent to all tasks.
    repeated = (
        passages.join(holders.hint("merge"), "hash")
        .where(~F.col("doc").eqNullSafe(F.col("holder")))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "end", F.xxhash64("holder").alias("holder"), "place")).alias("passages"))
    )

    @F.pandas_udf("array<int>")
    def deletions(shared: pd.Series, passages: pd.Series) -> pd.Series:
        rows = [repeated_lines(list(s), [] if p is None else list(p), min_words) for s, p in zip(shared, passages, strict=True)]
        return pd.Series(rows, dtype=object)

    cut = materialize(
        shared.where("later").join(repeated.hint("merge"), "doc", "left").select("doc", deletions("shared", "passages").alias("cut")).where(F.size("cut") > 0),
        "lines-cut",
    )
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # The cuts grow with the documents, so they are never sent to all tasks.
    joined = docs.select(row.alias("row"), doc.alias("doc")).join(cut.hint("merge"), "doc", "left")
    split = F.split(F.col("row").getField(text), "\n")
    kept = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("cut", i)), "\n")
    gone = F.array_join(F.filter(split, lambda line, i: F.array_contains("cut", i)), "\n")
    cut_text = F.when(F.col("cut").isNull(), F.col("row").getField(text)).otherwise(kept)
    added = {
        "deleted_lines": F.coalesce(F.size("cut"), F.lit(0)),
        "deleted_words": F.when(F.col("cut").isNull(), 0).otherwise(F.regexp_count(gone, F.lit(WORD))),
    }
    columns = [(cut_text if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns if c not in added]
    return joined.select(*columns, *[value.alias(name) for name, value in added.items()])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return delete_repeated_blocks(docs)
