"""SentencePiece encoding and decoding with a given byte-pair model.

A task encodes a batch of texts at once. It indexes the words that are new to it in
a suffix array, each distinct one once, finds every place of every piece by binary
search, and sorts the resulting edges by where they end in their word. One pass
over those positions then settles all words side by side. Their pieces are kept for
the next batches, up to a fixed size.

The pass needs no scores along a path: a byte-pair encoding is the one sequence
of pieces in which every two neighbours, joined and encoded on their own, stay as
they are. So the last piece at a position is the one that gets on with the last
piece where it starts. Which pieces get on is learned once per pair.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# SentencePiece writes a space as this character, and reads both alike.
SPACE = "▁"
# A segment is a run of spaces with the text up to the next one; no piece goes beyond it.
SEGMENT = re.compile(r" *[^ ]+| +")
# Characters of words that are indexed at a time, which bounds a task's memory; one word stays whole.
INDEXED_CHARS = 250_000
# Characters of known words that a task keeps at most between batches.
KEPT_CHARS = 4_000_000
# Characters of text that are encoded at a time; one text stays whole.
BATCH_CHARS = 2_000_000


class PieceModel:
    """The pieces of a SentencePiece model and the rule by which two of them stand side by side."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        spm = SentencePieceProcessor(model_proto=model)
        ids = range(spm.get_piece_size())
        self.text = [spm.id_to_piece(i).replace(SPACE, " ") for i in ids]
        self.bytes = {int(self.text[i][1:-1], 16): i for i in ids if spm.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte pieces, so it cannot encode every text")
        special = {i for i in ids if spm.is_byte(i) or spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i)}
        self.ids = np.array([i for i in ids if i not in special])
        self.score = {self.text[i]: spm.get_score(i) for i in self.ids.tolist()}
        if any(re.search("[^ ] ", piece) for piece in self.score):
            raise ValueError("the model has pieces that go beyond a word")
        self.raw = [self.text[i].encode() if i not in special else b"" for i in ids]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        self.is_byte = np.zeros(len(ids), bool)
        self.is_byte[list(self.bytes.values())] = True
        self.size = np.array([len(self.raw[i]) for i in self.ids])
        self.depth = -(-int(self.size.max()) // 8)
        self.pairs: dict[int, bool] = {}
        self.as_array = pa.array(self.raw, pa.binary())
        self.forget()

    def forget(self) -> None:
        """Start without known words."""
        self.index: dict[str, int] = {}
        self.kept_chars = 0
        # Pieces of all known words in a row, and where those of each word begin.
        self.pieces, self.begin = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words, in groups of a bounded size, and know them from now on."""
        found, sizes, group, chars = [self.pieces], [], [], 0
        for word in [*words, None]:
            if group and (word is None or chars + len(word) > INDEXED_CHARS):
                pieces, counts = encode_segments(group, self)
                found.append(pieces.astype(np.int32))
                sizes.append(counts)
                group, chars = [], 0
            if word is not None:
                group.append(word)
                chars += len(word)
                self.kept_chars += len(word)
        self.pieces = np.concatenate(found)
        self.begin = np.concatenate((self.begin, self.begin[-1] + np.cumsum(np.concatenate(sizes)))) if sizes else self.begin

    def get_on(self, left: int, right: int) -> bool:
        """Whether the two pieces, joined, are encoded as just these two; ``left`` is -1 at the start of a word."""
        first = self.text[left] if left >= 0 else ""
        parts, border = [*first, *self.text[right]], len(first)
        ends = list(range(1, len(parts) + 1))
        while True:
            merged = [(self.score.get(a + b, -np.inf), -n) for n, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            best, at = max(merged, default=(-np.inf, 0))
            if best == -np.inf:
                return len(parts) == 1 + (left >= 0)
            if ends[-at] == border:
                return False
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            del ends[-at]

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``get_on`` for many pairs; bytes of characters without a piece get on with everything."""
        keys, back = np.unique((left + 1) * len(self.text) + right, return_inverse=True)
        known = self.pairs
        for key in keys.tolist():
            if key not in known:
                before, after = divmod(key, len(self.text))
                free = self.is_byte[after] or (before and self.is_byte[before - 1] and self.get_on(-1, after))
                known[key] = bool(free or self.get_on(before - 1, after))
        return np.fromiter(map(known.__getitem__, keys.tolist()), bool, len(keys))[back]


@lru_cache(maxsize=2)
def _piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _keys(text: np.ndarray, depth: int) -> list[np.ndarray]:
    """The first ``8 * depth`` bytes from every position, as big-endian numbers."""
    padded = np.concatenate((text, np.zeros(8 * depth + 8, np.uint8)))
    at = np.lib.stride_tricks.as_strided(padded[: len(text) + 8 * depth].view(), (len(text) + 8 * (depth - 1), 8), (1, 1))
    numbers = np.ascontiguousarray(at).view(">u8").ravel().astype(np.uint64)
    return [numbers[8 * k : 8 * k + len(text)] for k in range(depth)]


def _lower_bound(keys: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """For every row of ``wanted``, how many sorted suffixes come before it."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(keys[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        less, equal = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
        for k, key in enumerate(keys):
            less |= equal & (key[middle] < wanted[:, k])
            equal &= key[middle] == wanted[:, k]
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[k], first[k] + 1, ...`` for ``count[k]`` numbers, one after the other."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _edges(text: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and piece of every place where a piece stands in ``text``."""
    keys = _keys(text, model.depth)
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]

    def bounds(fill: bytes) -> np.ndarray:
        padded = b"".join(model.raw[i].ljust(8 * model.depth, fill) for i in model.ids)
        return _lower_bound(keys, np.frombuffer(padded, ">u8").astype(np.uint64).reshape(-1, model.depth))

    low, high = bounds(b"\0"), bounds(b"\xff")
    start, size, piece = order[_ranges(low, high - low)], np.repeat(model.size, high - low), np.repeat(model.ids, high - low)
    # Characters that are no piece of their own are spelled in bytes.
    lead = np.append(np.flatnonzero((text & 0xC0) != 0x80), len(text))
    width = np.zeros(len(text), np.int64)
    width[lead[:-1]] = np.diff(lead)
    width[start[size == width[start]]] = 0
    unknown = np.flatnonzero(width)
    spelled = _ranges(unknown, width[unknown])
    byte_ids = np.array([model.bytes[b] for b in range(256)])
    return (
        np.concatenate((start, spelled)),
        np.concatenate((size, np.ones(len(spelled), np.int64))),
        np.concatenate((piece, byte_ids[text[spelled]])),
    )


def encode_segments(segments: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all segments in a row, and how many each has."""
    if not segments:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    raw = [s.encode("utf-8", "replace") for s in segments]
    sizes = np.array([len(r) for r in raw])
    text = np.frombuffer(b"".join(raw), np.uint8)
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(raw)), sizes)
    start, size, piece = _edges(text, model)
    segment = owner[start]
    end = start - begin[segment] + size
    inside = end <= sizes[segment]
    start, size, piece, segment, end = (x[inside] for x in (start, size, piece, segment, end))
    order = np.argsort(end, kind="stable")
    # Every segment has one node more than bytes; node 0 stands before its text.
    source, piece = (start + segment)[order], piece[order]
    target = source + size[order]
    last, came = np.full(len(text) + len(raw), -1), np.zeros(len(text) + len(raw), np.int64)
    reached = np.zeros(len(last), bool)
    reached[begin + np.arange(len(raw))] = True
    cuts = np.flatnonzero(np.diff(end[order])) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(order)], strict=True):
        s, p = source[a:b], piece[a:b]
        good = np.flatnonzero(reached[s])
        good = good[model.allowed(last[s[good]], p[good])]
        t = target[a:b][good]
        last[t], came[t], reached[t] = p[good], s[good], True
    first = begin + np.arange(len(raw))
    at, active, found, whose = first + sizes, np.arange(len(raw)), [], []
    while len(active := active[at[active] > first[active]]):
        found.append(last[at[active]])
        whose.append(active)
        at[active] = came[at[active]]
    pieces, whose = np.concatenate(found[::-1]), np.concatenate(whose[::-1])
    return pieces[np.argsort(whose, kind="stable")], np.bincount(whose, minlength=len(raw))


def encode_texts(texts: list[str | None], model: PieceModel) -> pa.ListArray:
    """Piece ids of every text; null for a null text and none for an empty one."""
    if model.kept_chars > KEPT_CHARS:
        model.forget()
    index, known = model.index, len(model.index)
    words, counts = [], []
    for text in texts:
        found = SEGMENT.findall(" " + text.replace(SPACE, " ")) if text else []
        words.append(np.fromiter([index.setdefault(word, len(index)) for word in found], np.int64, len(found)))
        counts.append(len(found))
    model.learn(list(islice(index, known, None)))
    words = np.concatenate(words) if words else np.zeros(0, np.int64)
    sizes = np.diff(model.begin)[words]
    values = model.pieces[_ranges(model.begin[words], sizes)]
    ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0, *counts])]
    nulls = pa.array([t is None for t in texts], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()), mask=nulls)


def decode_pieces(rows: pa.ListArray, model: PieceModel) -> pa.Array:
    """The text of every list of piece ids; undoes ``encode_texts``."""
    parts = pc.take(model.as_array, rows.flatten())
    lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
    ends = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, parts), b"")
    try:
        texts = joined.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([raw.decode("utf-8", "replace") for raw in joined.to_pylist()], pa.string())
    # The first space was put there by the encoding.
    return pc.if_else(rows.is_valid(), pc.utf8_slice_codeunits(texts, 1), pa.scalar(None, pa.string()))


def _encode(texts: pa.Array, model: PieceModel) -> pa.Array:
    """``encode_texts`` in batches of a bounded size."""
    done, batch, chars = [], [], 0
    for text in texts:
        batch.append(text.as_py())
        chars += len(batch[-1] or "")
        if chars >= BATCH_CHARS:
            done.append(encode_texts(batch, model))
            batch, chars = [], 0
    return pa.concat_arrays([*done, encode_texts(batch, model)])


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the piece model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(spark: SparkSession, text: str | Column, model: bytes) -> Column:
    """Column of piece ids (``array<int>``) of a text column.

    Equal to the model library's own encoding for models that leave the text as
    it is but for a leading space. A null text gives null, an empty one an empty
    array, and texts of any length are encoded whole.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, _piece_model(shared.value))

    return encode(text)


def decoded(spark: SparkSession, ids: str | Column, model: bytes) -> Column:
    """Column of texts for a column of piece ids; undoes ``encoded``, but for U+2581, which comes back as a space."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return decode_pieces(rows, _piece_model(shared.value))

    return decode(ids)


def encode_documents(docs: DataFrame, text: str = "text", model: bytes | None = None) -> DataFrame:
    """``docs`` with ``pieces`` and ``n_pieces`` for its text; columns of these names are replaced."""
    model = model or read_model()
    return docs.withColumn("pieces", encoded(docs.sparkSession, F.col(f"`{text}`"), model)).withColumn(
        "n_pieces", F.coalesce(F.size("pieces"), F.lit(0))
    )


def round_trip(spark: SparkSession, text: str | Column, model: bytes) -> Column:
    """Struct of ``pieces`` and ``decoded``, the text that they stand for; each text is encoded once."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<pieces array<int>, decoded string>")
    def both(texts: pa.Array) -> pa.Array:
        pieces = _encode(texts, _piece_model(shared.value))
        return pa.StructArray.from_arrays([pieces, decode_pieces(pieces, _piece_model(shared.value))], ["pieces", "decoded"])

    return both(text)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    coded = docs.select("doc_id", round_trip(spark, "text", read_model()).alias("coded"))
    return coded.select("doc_id", "coded.pieces", F.coalesce(F.size("coded.pieces"), F.lit(0)).alias("n_pieces"), "coded.decoded")
