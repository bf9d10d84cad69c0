"""Personal data in texts: exact patterns, and a skip-chain random field for other spellings of the same data.

E-mail and IP addresses, card and phone numbers are found by pattern. People also
write them in ways that no pattern can tell from harmless numbers, such as the last
digits of a phone number. The field decides on those: every token with a digit or an
``@`` is a node, neighbours in the text are linked, and so are repeated or similar
tokens however far apart, with shared potentials. What the patterns found is given,
and messages passed around the document carry its labels to the other mentions.

The potentials are learned from the texts themselves: mentions that the patterns
find are written anew in another spelling, beside numbers of the same shape.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.samples import thinned

KINDS = ("email", "ip", "card", "phone")
NOTHING = len(KINDS)
# Texts to learn the potentials from, the only part of the work that does not grow with the corpus.
SAMPLE_ROWS = 20_000
# A further mention counts as found from this belief on.
LEAST_BELIEF = 0.9
ROUNDS = 12

# All numbers, IP addresses and phone numbers lie within such runs, so only these are searched.
NUMBERS = re.compile(r"[0-9+][0-9 ().+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]*")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9](?:[().-]*[0-9])*")
NO_DIGITS = re.compile(r"[^0-9]+")

# Links: side by side, the same token elsewhere, a similar token elsewhere.
BESIDE, SAME, SIMILAR = range(3)
TAIL_DIGITS = 7
FEATURES = 14


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _addresses(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of everything around an ``@``, and whether it is a whole e-mail address."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else HOST.match(text, at + 1).end()
        yield start, end, domain is not None
        if domain:
            done = end
        at = text.find("@", max(end, at + 1) if domain else at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Spans that match a pattern and its check, ordered by start and kind."""
    found = [Span(start, end, 0) for start, end, whole in _addresses(text) if whole] if "@" in text else []
    for run in NUMBERS.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        for match in IP.finditer(text, start, end):
            parts = [p.lstrip("0") for p in match[0].split(".")]
            if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
                found.append(Span(*match.span(), 1))
        for match in CARD.finditer(text, start, end):
            digits = NO_DIGITS.sub("", match[0])
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(Span(*match.span(), 2))
        for match in PHONE.finditer(text, start, end):
            if 9 <= len(NO_DIGITS.sub("", match[0])) <= 15:
                found.append(Span(*match.span(), 3))
    return sorted(found, key=lambda s: (s.start, s.kind))


class Graph:
    """The nodes and links of many documents side by side."""

    def __init__(self) -> None:
        self.spans: list[Span] = []
        self.documents: list[int] = []
        self.features: list[tuple[int, ...]] = []
        self.links: list[tuple[int, int, int]] = []

    def add(self, document: int, text: str, known: list[Span]) -> None:
        """Add a document whose ``known`` spans are given; without other tokens it needs no nodes."""
        free = self._free_tokens(text, known)
        if not free:
            return
        heads: dict[str, int] = {}
        before = None
        for span in sorted([*known, *free], key=lambda s: (s.kind == NOTHING, s.start)):
            token = text[span.start : span.end].lower()
            digits = NO_DIGITS.sub("", token)
            if "@" in token:
                key = token[: token.index("@")]
            else:
                key = digits[-TAIL_DIGITS:]
            node = len(self.spans)
            self.spans.append(span)
            self.documents.append(document)
            self.features.append(self._features(text, span, token, len(digits)) if span.kind == NOTHING else (0,) * FEATURES)
            # Every mention is linked to the first one, given ones first, so there are no more links than tokens.
            if len(key) > 3 and (head := heads.setdefault(key, node)) != node:
                other = self.spans[head]
                alike = NO_DIGITS.sub("", text[other.start : other.end]) == digits
                self.links.append((head, node, SAME if alike else SIMILAR))
            if span.kind == NOTHING:
                if before is not None and 0 <= span.start - self.spans[before].end <= 2:
                    self.links.append((before, node, BESIDE))
                before = node

    @staticmethod
    def _free_tokens(text: str, known: list[Span]) -> list[Span]:
        tokens = [(s, e) for s, e, whole in _addresses(text) if not whole and s < e - 1] if "@" in text else []
        for run in NUMBERS.finditer(text):
            tokens += [m.span() for m in NUMBER.finditer(text, *run.span())]
        taken, free, n, reach = known, [], 0, 0
        for start, end in sorted(tokens):
            while n < len(taken) and taken[n].start < end:
                reach, n = max(reach, taken[n].end), n + 1
            if start >= reach:
                free.append(Span(start, end, NOTHING))
                reach = end
        return free

    @staticmethod
    def _features(text: str, span: Span, token: str, digits: int) -> tuple[int, ...]:
        """What the token looks like: size, signs, and letters around it."""
        size = (digits > 0) + (digits > 3) + (digits > 6) + (digits > 9) + (digits > 11) + (digits > 19)
        inside_word = text[span.start - 1 : span.start].isalpha() or text[span.end : span.end + 1].isalpha()
        dots = token.count(".")
        return (1, *[int(size == n) for n in range(7)], int("@" in token), int(dots == 1), int(dots == 3),
                int(dots == 2 or dots > 3), int("-" in token), int(inside_word))


def beliefs(graph: Graph, potentials: np.ndarray) -> np.ndarray:
    """Chance of every label at every node, after ``ROUNDS`` of loopy message passing.

    ``potentials`` has a row per feature, and then one per kind of link and label of the other end.
    """
    labels = NOTHING + 1
    alone = np.array(graph.features, float).reshape(-1, FEATURES) @ potentials[:FEATURES]
    given = np.array([s.kind for s in graph.spans])
    fixed = given != NOTHING
    alone[fixed] = -50.0
    alone[fixed, given[fixed]] = 0.0
    total = alone
    if graph.links:
        a, b, kind = np.array(graph.links).T
        pair = potentials[FEATURES:].reshape(3, labels, labels)
        pair = (pair + pair.transpose(0, 2, 1)) / 2
        source, target, shared = np.concatenate((a, b)), np.concatenate((b, a)), pair[np.concatenate((kind, kind))]
        back = np.roll(np.arange(len(source)), len(a))
        sent = np.zeros((len(source), labels))
        for _ in range(ROUNDS):
            cavity = total[source] - sent[back]
            heard = np.logaddexp.reduce(cavity[:, :, None] + shared, axis=1)
            sent = (sent + heard - heard.max(axis=1, keepdims=True)) / 2
            total = alone + np.stack([np.bincount(target, sent[:, y], len(alone)) for y in range(labels)], axis=1)
    chances = np.exp(total - total.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def further_mentions(graph: Graph, chances: np.ndarray) -> dict[int, list[Span]]:
    """Spans that only the field found, by document; neighbouring tokens of a kind are one span."""
    found: dict[int, list[Span]] = {}
    for node in np.flatnonzero(chances[:, :NOTHING].max(axis=1, initial=0) >= LEAST_BELIEF).tolist():
        start, end, given = graph.spans[node]
        if given == NOTHING:
            spans, kind = found.setdefault(graph.documents[node], []), int(chances[node].argmax())
            if spans and spans[-1].kind == kind and start - spans[-1].end <= 2:
                start = spans.pop().start
            spans.append(Span(start, end, kind))
    return found


def respelled(mention: str, kind: int, pick: random.Random) -> str:
    """The same data in a spelling that the patterns do not cover."""
    digits = NO_DIGITS.sub("", mention)
    if kind == 0:
        return mention[: mention.index(".", mention.index("@"))]
    if kind == 1:
        return mention.replace(".", "-")
    if kind == 2:
        return ".".join(digits[n : n + 4] for n in range(0, len(digits), 4))
    short = f"{digits[-7:-4]}-{digits[-4:]}"
    return pick.choice((short, f"({digits[-10:-7]}) {short}", f"{digits[-10:-7]}-{short}"))


def _examples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features, labels of the linked nodes, and the right label of every free node of a text with respelled mentions."""
    pick = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    wanted = {}
    for span in pattern_spans(text):
        mention = respelled(text[span.start : span.end], span.kind, pick)
        other = "".join(pick.choice("0123456789") if c.isdigit() else pick.choice("abcdefgh") if c.isalpha() else c for c in mention)
        for content, kind in ((mention, span.kind), (other, NOTHING)):
            text += "\n...\n"
            wanted.update(dict.fromkeys(range(len(text), len(text) + len(content)), kind))
            text += content
    graph = Graph()
    graph.add(0, text, pattern_spans(text))
    free = np.array([s.kind == NOTHING for s in graph.spans], bool)
    right = np.array([wanted.get(s.start, s.kind) if s.kind == NOTHING else s.kind for s in graph.spans], int)
    around = np.zeros((len(free), 3 * (NOTHING + 1)))
    for a, b, kind in graph.links:
        around[a, kind * (NOTHING + 1) + right[b]] += 1
        around[b, kind * (NOTHING + 1) + right[a]] += 1
    features = np.array(graph.features, float).reshape(-1, FEATURES)
    return np.hstack((features, np.minimum(around, 2)))[free], right[free]


def learn_potentials(inputs: np.ndarray, right: np.ndarray, steps: int = 400, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Maximise the chance of every node's label given the labels of its neighbours."""
    potentials = np.zeros((inputs.shape[1], NOTHING + 1))
    # Harmless numbers outweigh the mentions, so labels count by their rarity.
    weight = 1 / np.maximum(np.bincount(right, minlength=NOTHING + 1), 1)[right]
    weight /= weight.sum()
    speed = np.zeros_like(potentials)
    for _ in range(steps):
        logits = inputs @ potentials
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(right)), right] -= 1
        speed = 0.9 * speed - rate * (inputs.T @ (error * weight[:, None]) + decay * potentials)
        potentials += speed
    return potentials


def fit_field(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS) -> np.ndarray | None:
    """Potentials learned from at most ``rows`` texts with a number or address, chosen by a hash of their ``key``."""
    slim = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).where(F.col("text").rlike("[0-9@]"))
    sample = thinned(slim, "key", rows).orderBy(F.xxhash64("key"), "key").limit(rows).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_examples(t.as_py()) for t in batch.column(0)]
            columns = [pa.array([a.astype(np.int8).tobytes() for a in part], pa.binary()) for part in zip(*found, strict=True)] if found else [pa.array([], pa.binary())] * 2
            yield pa.RecordBatch.from_arrays(columns, ["inputs", "labels"])

    found = sample.mapInArrow(run, "inputs binary, labels binary").toArrow()
    labels = np.frombuffer(b"".join(found["labels"].to_pylist()), np.int8).astype(int)
    if not (labels != NOTHING).any():
        return None
    inputs = np.frombuffer(b"".join(found["inputs"].to_pylist()), np.int8).reshape(len(labels), -1)
    return learn_potentials(inputs.astype(float), labels)


def find_personal_data(docs: DataFrame, potentials: np.ndarray | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text: ``key`` and the two lists ``known`` and ``further``.

    Lists hold structs of ``kind``, ``start`` and ``end`` (code points, end exclusive),
    by start and then in the order of ``KINDS``. ``known`` spans match a pattern;
    those of different kinds may overlap. ``further`` ones were found by the field and
    overlap none of them; without ``potentials`` there are none. Null and empty texts
    give empty lists, repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(potentials)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def column(lists: list[list[Span]]) -> pa.Array:
        rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans] for spans in lists]
        return pa.array(rows, span)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            graph, known = Graph(), []
            for n, value in enumerate(batch.column(1)):
                content = value.as_py() or ""
                known.append(pattern_spans(content))
                if shared.value is not None:
                    graph.add(n, content, known[-1])
            further = further_mentions(graph, beliefs(graph, shared.value)) if graph.spans else {}
            lists = [column(known), column([further.get(n, []) for n in range(len(known))])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], [key, "known", "further"])

    kind = docs.schema[key].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int>>"
    slim = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`"))
    return slim.mapInArrow(run, f"`{key}` {kind}, known {spans}, further {spans}")


def _as_text(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    rank = F.array(*[F.lit(k) for k in KINDS])
    every = F.transform(
        F.concat("known", "further"), lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]).alias("nth"), s["end"], s["kind"])
    )
    return found.select(
        "doc_id", *counts, F.sha2(_as_text("known").cast("binary"), 256).alias("base_sha256"), _as_text(F.sort_array(every)).alias("spans"),
        F.size("further").cast("long").alias("n_further"),
    )
