"""Repair damaged conversations with the cheapest edits.

A sound conversation may open with a system turn, and then users and assistants
take turns, the assistant last. Every turn is kept (K), given the role that fits (R)
or deleted (D), and empty turns may be inserted (I). The edits are arcs of a lattice:
a layer for each turn, and in each layer a node for the role that came last.

The cheapest way through is found by an auction. Every node has a price, its bid for
the rest of the way. A path grows from a node along the arc that its price pays for;
where none is that cheap, the price rises to the least offer and the path shrinks.
Layers are settled from the last to the first, so that no path leaves its layer, and
equal situations are settled once. The final prices leave only arcs of cheapest ways
tight, and the repair follows these, in ties by the first letter of the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

BLANKS = " \t\n\x0b\f\r"
# What is wrong with a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# Nodes of a layer: no turn yet, or the role of the last one.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# Where a turn with a free choice between user and assistant leads.
FITTING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

REPORT = {**dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "long"), "audit": "string", "repaired_sha256": "string"}
EDITS = {"step": "long", "edit": "string", "role": "string", "text": "string"}
BATCH_CHARS, BATCH_ROWS = 4_000_000, 10_000


class Layer(NamedTuple):
    """A settled layer: prices less the lowest, that lowest price, and from each node the edits and the next node."""

    prices: tuple[int, ...]
    base: int
    moves: tuple[tuple[str, int], ...]


def _arcs(turn: tuple[str, int] | None, node: int) -> list[tuple[str, int, bool, int]]:
    """Edit, cost, whether it goes on to the next layer, and the node it leads to; sorted by edit."""
    insert = ("I", INSERT_COST, False, FITTING[node])
    if turn is None:
        return [("", 0, True, node), insert] if node in (NOTHING, ASSISTANT) else [insert]
    initial, fault = turn
    arcs = [("D", DELETE_COST, True, node), insert]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial in FOLLOWS[node]:
            arcs.append(("K", extra, True, FOLLOWS[node][initial]))
        arcs.append(("R", RETYPE_COST + extra, True, FITTING[node]))
    return arcs


@lru_cache(maxsize=100_000)
def settle(turn: tuple[str, int] | None, ahead: tuple[int, ...]) -> Layer:
    """Prices and tight arcs of the layer of ``turn`` (role initial and fault; None after the last turn)."""
    prices, settled = [0] * 4, [False] * 4

    def offer(arc: tuple[str, int, bool, int]) -> int:
        _, cost, onward, node = arc
        return cost + (ahead if onward else prices)[node]

    for origin in range(4):
        path = [origin]
        while True:
            arc = min(_arcs(turn, path[-1]), key=offer)
            if offer(arc) > prices[path[-1]]:
                prices[path[-1]] = offer(arc)
                if len(path) > 1:
                    path.pop()
            elif arc[2] or settled[arc[3]]:
                break
            else:
                path.append(arc[3])
        for node in path:
            settled[node] = True
    moves = []
    for node in range(4):
        edits, onward = "", False
        while not onward:
            edit, _, onward, after = next(arc for arc in _arcs(turn, node) if offer(arc) == prices[node])
            edits, node = edits + edit, after
        moves.append((edits, node))
    base = min(prices)
    return Layer(tuple(p - base for p in prices), base, tuple(moves))


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, list[str]]:
    """Cost of the repair, and the edits up to and with each turn; the last entry holds those after all turns."""
    layers = [settle(None, (0,) * 4)]
    cost = layers[0].base
    for turn in reversed(turns):
        layers.append(settle(turn, layers[-1].prices))
        cost += layers[-1].base
    edits, node = [], NOTHING
    for layer in reversed(layers):
        done, node = layer.moves[node]
        edits.append(done)
    return cost + layers[-1].prices[NOTHING], edits


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


class _Conversation:
    """One conversation as it streams past: first all turns without their text, then with it."""

    def __init__(self, rows: Iterator[tuple]):
        self.rows = rows
        self.kinds: list[tuple[str, int]] = []
        self.counts = [0] * 4
        self.illegal = self.gaps = 0
        first = last = None
        distinct, self.next_row = 0, None
        for row in rows:
            _, part, turn, role, fault, _ = row
            if part > 0:
                self.next_row = row
                break
            if part < 0:
                continue
            self.illegal += bool(self.kinds) and self.kinds[-1][0] + role[:1] not in LEGAL_PAIRS
            self.kinds.append((role[:1], fault))
            self.counts[fault] += 1
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if distinct:
            self.gaps = last - first + 1 - distinct
        self.cost, self.edits = cheapest_edits(self.kinds)

    def repaired(self) -> Iterator[tuple[str, str | None, str | None]]:
        """Edit, role and text of every turn, deleted ones with neither."""
        node, row = NOTHING, self.next_row
        for edits in self.edits:
            for edit in edits:
                if edit == "D":
                    yield edit, None, None
                    continue
                kept = edit == "K"
                node = FOLLOWS[node][row[3][:1]] if kept else FITTING[node]
                yield edit, row[3] if kept else ROLES[node], "" if edit == "I" else row[5]
            row = next(self.rows, None)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for key, rows in groupby(_rows(batches), key=lambda row: row[0]):
        found = _Conversation(rows)
        text, between = hashlib.sha256(), b""
        for edit, role, content in found.repaired():
            if edit != "D":
                text.update(between + f"{role}:{content}".encode())
                between = b"\n"
        _, blank, duplicate, truncated = found.counts
        yield key, found.gaps, blank, duplicate, truncated, found.illegal, found.cost, "".join(found.edits), text.hexdigest()


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for key, rows in groupby(_rows(batches), key=lambda row: row[0]):
        for step, edit in enumerate(_Conversation(rows).repaired()):
            yield key, step, *edit


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def _streamed(turns: DataFrame, conversations: DataFrame | None, key: str, found, columns: dict[str, str]) -> DataFrame:
    """Runs ``found`` over each conversation's turns in order, twice in a row: without and then with their text."""
    id_, role, text = F.col(f"`{key}`"), F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select(id_.alias("key"), F.lit(True).alias("real"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    if conversations is not None:
        none = [F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")]
        rows = rows.unionByName(conversations.select(id_.alias("key"), F.lit(False).alias("real"), *none).distinct())
    in_order = Window.partitionBy("key").orderBy("turn", "role", "text")
    alike = Window.partitionBy("key", "real", "role", F.sha2(F.col("text").cast("binary"), 256)).orderBy("place")
    said = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(said == "", BLANK)
        .when(F.col("nth") > 1, DUPLICATE)
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    rows = rows.withColumn("place", F.row_number().over(in_order)).withColumn("nth", F.row_number().over(alike))
    part = F.explode(F.when(F.col("real"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(-1)))).alias("part")
    twice = rows.select("key", part, "turn", "role", fault.alias("fault"), "text", "place")
    twice = twice.withColumn("text", F.when(F.col("part") == 1, F.col("text")))
    # The windows have brought every conversation into one task, where it streams past in order.
    ordered = twice.sortWithinPartitions("key", "part", "place").drop("place")
    schema = StructType([StructField(key, turns.schema[key].dataType)])
    for name, kind in columns.items():
        schema.add(name, kind)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for row in found(batches):
            waiting.append(row)
            size += len(row[-1] or "")
            if len(waiting) >= BATCH_ROWS or size >= BATCH_CHARS:
                yield _batch(waiting, arrow)
                waiting, size = [], 0
        yield _batch(waiting, arrow)

    return ordered.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Every edit of the repair in order: ``key``, ``step``, ``edit``, ``role`` and ``text``.

    The repaired conversation is what is left without the deleted turns, which have
    neither role nor text. ``turns`` are read as in ``repair_report``.
    """
    return _streamed(turns, None, key, _edits, EDITS)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest of the result.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``; a null role or text reads as a
    single space. Turns are taken by number, null first, then by role and text. ``gaps``
    are missing turn numbers, ``illegal`` neighbours whose roles don't follow each other.
    Blank turns, repeats of an earlier turn and turns without a final mark are counted by
    their first fault; the first two kinds must go. ``repaired_sha256`` covers the
    ``role:text`` lines that are left. Rows with a null ``key`` are one conversation.
    Those in ``conversations`` without any turn get zeros and an empty repair.

    A digest needs its text in order, so one task reads each conversation, but as a
    stream: in memory it takes some 50 bytes a turn, whatever the length of the texts.
    """
    return _streamed(turns, conversations, key, _reports, REPORT)
