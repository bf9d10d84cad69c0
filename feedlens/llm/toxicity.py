"""Toxicity scores from gradient-boosted trees over a few dense text features.

The features are rates of insulting words, of such words near a second-person
pronoun, of capitals, of punctuation and of obfuscated spellings. Insults come
from a short list and from the labelled texts themselves: word beginnings that
occur in toxic texts far more often than chance allows, which also finds them in
languages without a list. Isotonic regression on labelled texts that the trees
have not seen turns their output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.samples import thinned
from feedlens.session import materialize

# Labelled texts to learn from, the only part of the work that does not grow with the corpus.
SAMPLE_ROWS = 20_000
# Stems learned from them, and how far beyond chance (in nats) each must be. A stem
# is a whole word, written with a final point, or the beginning of a longer one.
LEARNED_STEMS = 1000
LEAST_EVIDENCE = 12.0
STEM_LETTERS = (4, 5, 6, 7, 8)
PREDICT_FROM = 0.3

# Insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots moron morons stupid dumb fool loser losers pathetic worthless disgusting trash garbage scum clown "
    "filth vermin imbecile dumbass bastard bitch asshole fuck fucking shit "
    "dummkopf trottel arschloch scheisse scheiße abschaum hurensohn wertlos erbärmlich "
    "imbécile crétin connard salaud ordure débile abruti merde minable "
    "idiota imbécil estúpido estúpida basura cabrón mierda pendejo asqueroso patético"
).split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi ton ta vous votre tú ti usted ustedes".split()
# Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

WORD = re.compile(r"[^\W_]+(?:[@$*'’\-]+[^\W_]+)*")
DISGUISED = re.compile(r"[^\W\d_]+[\d@$*]+[^\W\d_]")
NEAR_WORDS = 5
FEATURES = ("listed", "learned", "kinds", "addressed", "capitals", "exclaimed", "punctuated", "disguised", "log_words")


def word_stems(word: str) -> list[str]:
    """The word itself, marked by a final point, and its beginnings."""
    return [word + ".", *[word[:n] for n in STEM_LETTERS if n < len(word)]]


def text_features(text: str | None, stems: frozenset[str]) -> tuple[float, ...]:
    """``FEATURES`` of a whole text; zeros for one without words."""
    text = text or ""
    words = WORD.findall(text.lower())
    if not words:
        return (0.0,) * len(FEATURES)
    disguised = [n for n, w in enumerate(words) if DISGUISED.match(w)]
    for n in disguised:
        words[n] = "".join(DISGUISES.get(c, c) for c in words[n])
    listed = [n for n, w in enumerate(words) if w in _INSULTS]
    learned = [n for n, w in enumerate(words) if not stems.isdisjoint(word_stems(w))] if stems else []
    hits = {*listed, *learned}
    addressed = sum(any(w in _SECOND_PERSON for w in words[max(0, n - NEAR_WORDS) : n + NEAR_WORDS + 1]) for n in hits)
    letters = sum(map(len, words))
    upper = len(_UPPER.findall(text))
    marks = text.count("!") + text.count("?")
    stops = marks + text.count(".") + text.count(",") + text.count("*") + text.count("#")
    size = len(words)
    return (
        100 * len(listed) / size, 100 * len(learned) / size, float(len({words[n] for n in hits})), 100 * addressed / size,
        upper / letters, marks / size, stops / size, len(disguised) / size, float(np.log1p(size)),
    )


_INSULTS, _SECOND_PERSON, _UPPER = frozenset(INSULTS), frozenset(SECOND_PERSON), re.compile("[A-ZÀ-ÖØ-Þ]")


def _stems(word: Column) -> Column:
    """``word_stems`` as a column."""
    beginnings = [F.when(F.length(word) > n, F.left(word, F.lit(n))) for n in STEM_LETTERS]
    return F.array(F.concat(word, F.lit(".")), *beginnings)


def learn_stems(labelled: DataFrame) -> list[str]:
    """Stems that mark toxic texts; ``labelled`` has ``text`` and ``toxic`` (0 or 1).

    Evidence is the log-likelihood ratio of the share of toxic texts among those
    that hold the stem against the share among all.
    """
    base = labelled.agg(F.avg("toxic")).first()[0]
    if not base or base == 1:
        return []
    words = F.array_remove(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")), "")
    stems = F.flatten(F.transform(words, _stems))
    held = labelled.select("toxic", F.explode(F.array_distinct(F.array_compact(stems))).alias("stem"))
    share = F.col("bad") / F.col("texts")
    gain = F.col("bad") * F.log(share / base) + (F.col("texts") - F.col("bad")) * F.coalesce(F.log((1 - share) / (1 - base)), F.lit(0.0))
    found = (
        held.groupBy("stem")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("texts"))
        .where((share > 0.5) & (gain >= LEAST_EVIDENCE))
        .orderBy(gain.desc(), "stem")
        .limit(LEARNED_STEMS)
    )
    return [row["stem"] for row in found.collect()]


def with_features(docs: DataFrame, stems: Sequence[str]) -> DataFrame:
    """``key`` and ``text`` turned into ``key`` and one column per feature."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(stems))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t.as_py(), shared.value) for t in batch.column(1)]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in rows.T]], ["key", *FEATURES])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(run, ", ".join([f"key {kind}", *[f"{f} double" for f in FEATURES]]))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Probability that each document is toxic.

    Learns from at most ``rows`` of ``labels`` (``key`` and a 0/1 ``label``; null
    ones are left out), chosen by a hash of the key. Returns one row per document
    with ``key`` and ``score``. Null and empty texts are scored like any other,
    by features that are all zero. Seven tenths of the labels train the trees, the
    others calibrate them. Where either part knows one class only, or none, every
    score is the share of toxic labels, or 0.
    """
    slim = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    marks = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("double").alias("toxic"))
    near = thinned(marks.where("key is not null and toxic is not null"), "key", rows)
    known = near.groupBy("key").agg(F.max("toxic").alias("toxic"))
    # The sample is bounded, so it may be sent to every task.
    sample = F.broadcast(materialize(known.orderBy(F.xxhash64("key"), "key").limit(rows), "toxic-sample"))
    labelled = materialize(slim.join(sample, "key"), "toxic-labelled")
    seen = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(10)) < 7
    both = labelled.groupBy(seen).agg(F.count_distinct("toxic").alias("classes")).where("classes > 1").count() == 2
    if not both:
        base = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        return slim.select(F.col("key").alias(key), F.lit(base).alias("score"))
    features = materialize(with_features(slim, learn_stems(labelled.where(seen))), "toxic-features")
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    known = ready.join(sample, "key").select("key", "features", "toxic").coalesce(4)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(known.where(seen))
    chance = vector_to_array("probability")[1]
    raised = trees.transform(known.where(~seen)).select("toxic", chance.alias("chance"))
    steps = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="score").fit(raised)
    scored = trees.transform(ready).select("key", chance.alias("chance"))
    return steps.transform(scored).select(F.col("key").alias(key), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them is held out from training to measure it."""

    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string")) % 4 == 2

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted")
    )
