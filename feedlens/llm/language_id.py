"""Language identification by averaged embeddings of hashed subwords.

A text is the average embedding of its subwords of two to four bytes, and a linear
softmax turns it into a language. Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled texts. A part of the
sample that training does not see sets the temperature of the scores and the
score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.samples import thinned

# Labelled texts to learn from, the only part of the work that does not grow with the corpus.
SAMPLE_ROWS = 4000
BUCKETS = 4096
DIMENSIONS = 16
SUBWORD_BYTES = (2, 3, 4)
# The share of accepted predictions that must be right on the calibration texts.
PRECISION = 0.99
UNDETERMINED = "und"

# ASCII bytes that are no letters count as one blank.
BLANKS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


class LanguageModel(NamedTuple):
    """Languages, the weights of every subword bucket, and the calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float


def subword_shares(text: str) -> np.ndarray:
    """Share of each hash bucket among the subwords of a whole text."""
    raw = f" {text.lower()} ".encode("utf-8", "replace").translate(BLANKS)
    letters = np.frombuffer(raw, np.uint8).astype(np.uint32)
    counts, rolled = np.zeros(BUCKETS), letters
    for size in range(2, max(SUBWORD_BYTES) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) ^ letters[size - 1 :]
        if size in SUBWORD_BYTES:
            mixed = (rolled * np.uint32(0x9E3779B1)) >> np.uint32(20)
            counts += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    return counts / max(1.0, counts.sum())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(shares: np.ndarray, labels: list[str], epochs: int = 30, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit the embeddings and the softmax, then the temperature and the rejection score."""
    languages = sorted(set(labels))
    wanted = np.array([languages.index(x) for x in labels], int)
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    held, seen = np.split(order, [len(order) // 5])
    # Averages of many small shares are short vectors; their common length is taken out.
    scale = 1 / max(np.sqrt((shares**2).sum(axis=1)).mean(), 1e-9)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    weights += random.normal(0, 0.1, weights.shape)
    balance = len(seen) / (len(languages) * np.maximum(1, np.bincount(wanted[seen], minlength=len(languages))))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(seen), max(1, len(seen) // 32)):
            x = shares[batch] * scale
            hidden = x @ embeddings
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), wanted[batch]] -= 1
            error *= np.minimum(balance[wanted[batch]], 5)[:, None] / max(1, len(batch))
            back = error @ weights.T
            weights -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embeddings -= step * x.T @ back
    whole = scale * embeddings @ weights
    check = held if len(held) else order
    logits = shares[check] @ whole + bias

    def loss(temperature: float) -> float:
        chances = _softmax(logits / temperature)[np.arange(len(check)), wanted[check]]
        return -np.log(np.maximum(chances, 1e-12)).mean()

    temperature = min(np.geomspace(0.25, 8, 21), key=loss)
    chances = _softmax(logits / temperature)
    best = np.sort(chances.max(axis=1))[::-1]
    right = (chances.argmax(axis=1) == wanted[check])[np.argsort(-chances.max(axis=1), kind="stable")]
    good = np.flatnonzero(np.cumsum(right) >= PRECISION * np.arange(1, len(right) + 1))
    return LanguageModel(languages, whole, bias, float(temperature), float(best[good[-1]]) if len(good) else 1.0)


def fit_languages(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", rows: int = SAMPLE_ROWS
) -> LanguageModel | None:
    """Learn from at most ``rows`` labelled texts, chosen by a hash of their ``key``; None without any."""
    slim = labelled.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language")
    )
    near = thinned(slim.where("language is not null"), "key", rows).where("text is not null")
    sample = near.orderBy(F.xxhash64("key"), "key").limit(rows).select("text", "language")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subword_shares(t.as_py()).astype(np.float32).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"shares": pa.array(found, pa.binary()), "language": batch.column(1)})

    found = sample.mapInArrow(shares, "shares binary, language string").toArrow()
    if not found.num_rows:
        return None
    matrix = np.stack([np.frombuffer(s, np.float32) for s in found["shares"].to_pylist()])
    return train(matrix, found["language"].to_pylist())


def predicted_language(spark: SparkSession, text: str | Column, model: LanguageModel | None) -> Column:
    """Struct of ``language``, ``score`` and ``accepted`` for a text column.

    Null texts, texts without a letter, and every text when there is no model
    give ``und`` with the score 0, not accepted. Whole texts are read.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language string, score double, accepted boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        model, rows = shared.value, []
        for value in texts:
            text = value.as_py()
            if model is None or not text or not any(map(str.isalpha, text)):
                rows.append((UNDETERMINED, 0.0, False))
                continue
            logits = subword_shares(text) @ model.weights + model.bias
            chances = _softmax(logits[None] / model.temperature)[0]
            best = int(chances.argmax())
            rows.append((model.languages[best], float(chances[best]), bool(chances[best] >= model.reject_below)))
        names, scores, accepted = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["language", "score", "accepted"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training to measure it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(spark, "text", model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", F.col("found.accepted").alias("accepted")
    )
