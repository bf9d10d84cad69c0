"""Quality rules: a table of thresholds over text measures, compiled into one
projection of built-in Spark functions.

Each document is judged on its own, so the work is a single scan without a
shuffle. A null text has no words, and fails the length rule like an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on with as be by this are from at or an "
    "le la les de des du et un une en est que qui dans pour par sur pas au avec "
    "der die das und zu den von mit sich dem ist ein eine nicht im auf für als auch "
    "el los las y del se con no una su para al lo como más o pero sus"
).split()

# Letters that these four languages do not use, of any script.
OTHER_LETTER = r"[\p{L}&&[^A-Za-zªºµÀÂÄÆÇÈÉÊËÎÏÔÖŒÙÛÜŸẞÁÍÑÓÚàâäæçèéêëîïôöœùûüÿßáíñóú]]"
# Frequent function words of languages that get by with their letters, without those that are mere syllables of the four.
OTHER_STOP_WORDS = (
    "ja että ovat oli mutta kun myös hän niin kuin joka tai sekä ei "  # Finnish
    "ning oma kui aga oli selle "  # Estonian
    "het een van niet zijn voor maar ook naar wordt nie vir "  # Dutch, Afrikaans
    "och att som inte för har med till og ikke til af det jeg "  # Swedish, Danish, Norwegian
    "við sem ekki hann "  # Icelandic
    "che di della sono anche nel gli "  # Italian
    "não uma dos mais como foi "  # Portuguese
    "amb els les per és "  # Catalan
    "yang dan untuk dengan dari ini itu tidak pada adalah "  # Indonesian, Malay
    "ang ng mga sa ay hindi "  # Tagalog
    "ya wa na kwa katika ni hii "  # Swahili
    "ukuthi futhi noma kodwa ukuba kunye "  # Zulu, Xhosa
    "waxaa iyo ayaa oo ka ku "  # Somali
    "da kuma wannan cikin suka "  # Hausa
    "eta bat dira zen baina "  # Basque
    "agus bhí seo tá yn yr ei wedi "  # Irish, Welsh
    "dhe një për nuk "  # Albanian
    "hogy nem egy és volt "  # Hungarian
    "nie jest się jak to na že nije koji "  # Polish, Czech, Croatian
    "bir ve bu için ile "  # Turkish
    "quod sed cum ad atque sunt "  # Latin
    "ny ary amin izay tamin "  # Malagasy
    "yo nan ak pou ki te "  # Haitian Creole
).split()


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; an open end is None.

    It also passes when its measure ``unless`` reaches ``reaches``.
    """

    measure: str
    low: float | None
    high: float | None
    unless: str | None = None
    reaches: float = 0.0


# A text without function words may still be clean prose in another language,
# so the stop-word rule spares texts with letters or function words of others.
RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("mean_word_length", 2, 20),
    Rule("symbol_ratio", None, 0.25),
    Rule("stop_word_ratio", 0.02, None, unless="other_language_ratio", reaches=0.02),
    Rule("dup_line_ratio", None, 0.7),
)
# The rules every caller gets before thresholds of taste apply.
BASE_RULES = RULES[:2]


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """Words inside ``size``-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Texts whose windows all differ stop
    after one hash-set pass. In the others, longs made of 33 hash bits and the
    position are sorted, which is quick and brings every repeated window next to
    a twin; only those candidates are then compared by their whole hash.
    """
    position_bits = (1 << 31) - 1
    hashes = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)])),
        1,
        F.greatest(F.size(words) - (size - 1), F.lit(0)),
    )

    def twins(ordered: Column, key) -> Column:
        """Entries whose neighbour in the sorted array has the same key."""

        def same(x: Column, other: Column) -> Column:
            return F.coalesce(key(x) == key(other), F.lit(False))

        return F.filter(ordered, lambda x, k: same(x, F.get(ordered, k - 1)) | same(x, F.get(ordered, k + 1)))

    def covered(h: Column) -> Column:
        packed = F.transform(h, lambda x, i: x.bitwiseAND(F.lit(~position_bits)).bitwiseOR(i.cast("long")))
        near = _let(F.sort_array(packed), lambda s: twins(s, lambda x: F.shiftright(x, 31)))
        places = F.transform(near, lambda x: x.bitwiseAND(F.lit(position_bits)).cast("int"))
        whole = F.sort_array(F.transform(places, lambda i: F.struct(F.get(h, i).alias("h"), i.alias("i"))))
        repeated = _let(whole, lambda s: twins(s, lambda x: x["h"]))
        spread = F.flatten(F.transform(repeated, lambda x: F.sequence(x["i"], x["i"] + (size - 1))))
        return F.size(F.array_distinct(spread))

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def split_words(text: Column) -> Column:
    """The words of a text: plain replacements and a one-character split, which beat a pattern."""
    for blank in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_measures(text: Column) -> Column:
    """Struct of the counts and ratios of a text that the rules use.

    Every part is worked out once, also where Spark moves the whole expression into a filter.
    """
    content = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD))
    stops = [*STOP_WORDS, *[w.capitalize() for w in STOP_WORDS]]
    others = [w for word in OTHER_STOP_WORDS for w in (word, word.capitalize()) if w not in stops]

    def word_counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stops))).cast("long").alias("n_stop_words"),
            F.size(F.filter(words, lambda w: w.isin(others))).cast("long").alias("n_other_stop_words"),
        )

    def line_counts(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    counts = F.struct(
        _let(split_words(content), word_counts).alias("words"),
        _let(lines, line_counts).alias("lines"),
        F.regexp_count(content, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(content, F.lit(OTHER_LETTER)).cast("long").alias("n_other_letters"),
    )

    def with_ratios(c: Column) -> Column:
        words, lines = c["words"], c["lines"]

        def share(part: Column, whole: Column) -> Column:
            return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))

        foreign = F.greatest(share(c["n_other_letters"], words["word_chars"]), share(words["n_other_stop_words"], words["n_words"]))
        return F.struct(
            *[words[n].alias(n) for n in ("n_words", "word_chars", "n_repeat_words")],
            lines["n_dup_lines"].alias("n_dup_lines"),
            c["n_symbols"].alias("n_symbols"),
            share(words["word_chars"], words["n_words"]).alias("mean_word_length"),
            share(c["n_symbols"], words["word_chars"]).alias("symbol_ratio"),
            share(words["n_stop_words"], words["n_words"]).alias("stop_word_ratio"),
            foreign.alias("other_language_ratio"),
            share(lines["n_dup_lines"], lines["n_lines"]).alias("dup_line_ratio"),
            share(words["n_repeat_words"], words["n_words"]).alias("repeat_word_ratio"),
        )

    return _let(counts, with_ratios)


def passes(measures: Column, rules: Sequence[Rule]) -> Column:
    """The rules as one boolean expression over the measures of a text."""
    verdict = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        spared = F.lit(False) if rule.unless is None else measures[rule.unless] >= rule.reaches
        if rule.low is not None:
            verdict = verdict & ((value >= rule.low) | spared)
        if rule.high is not None:
            verdict = verdict & ((value <= rule.high) | spared)
    return verdict


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Documents that pass every rule, with the columns they came with.

    Null and empty texts go, repeated rows stay repeated, and an empty table
    gives an empty one.
    """
    return docs.where(_let(text_measures(F.col(f"`{text}`")), lambda m: passes(m, rules)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ratios = ("mean_word_length", "symbol_ratio", "stop_word_ratio", "dup_line_ratio")
    return docs.select("doc_id", text_measures(F.col("text")).alias("measures")).select(
        "doc_id",
        *[f"measures.{c}" for c in counts],
        (~passes(F.col("measures"), BASE_RULES)).alias("base_failed"),
        passes(F.col("measures"), RULES).alias("kept"),
        *[f"measures.{c}" for c in ratios],
    )
