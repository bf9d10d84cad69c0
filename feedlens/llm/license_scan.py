"""License scan: find licence notices in texts by the positions of their rarest words.

Every notice is a template of words with one mandatory key phrase. One scan keeps,
per document, only the places of words that occur in some template. Their
document frequencies over the whole corpus give each word its inverse document
frequency. The two rarest words of every key phrase are its postings: each place
of the rarer one is looked up, and the other must stand at its distance. Only
there is the key phrase compared word for word, and the notice around it weighed.

The index of postings is one constant, so neither the plan nor the work on a
document without rare words grows with the number and length of the notices.
All of it is built-in Spark functions. Nothing is shuffled but the word counts,
of which there are at most as many as template words.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import materialize

# Everything but ASCII letters, digits and characters beyond ASCII separates words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A licence notice in lower case; ``key`` is the part that must stand word for word."""

    label: str
    text: str
    key: str


# Notices as licence authors recommend them, and short forms in common use.
NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("cc-by-nc", "this work is licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           "creative commons attribution noncommercial"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution 4 0"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3",
           "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "under the terms of the gnu affero general public license version 3",
           "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies",
           "distribute this software for any purpose with or without fee is hereby granted"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify "
           "publish use compile sell or distribute this software either in source code form or as a compiled binary for any "
           "purpose commercial or non commercial and by any means",
           "free and unencumbered software released into the public domain"),
)

# Notices whose labels the short digest of a scan reports on their own.
BASE_LABELS = ("mit", "apache-2", "cc-by-nc")
BASE_KEYS = ("under the mit license", "apache license version 2", "cc by nc")

# Postings: where a rare word stands in which key phrase, and which other rare word stands how many words after it.
INDEX = """
    postings map<string, array<struct<notice: int, offset: int, other: string, gap: int>>>,
    notices array<struct<label: string, key: string, phrase: array<string>, before: int, words: array<string>, weights: array<double>>>
"""


def _vocabulary(notices: Sequence[Notice]) -> list[str]:
    return sorted({word for notice in notices for word in notice.text.split()})


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def notice_words(docs: DataFrame, key: str, text: str, notices: Sequence[Notice]) -> DataFrame:
    """Per document: ``key``, ``n_words`` and ``hits``, the template words it holds with their positions."""
    vocabulary = _vocabulary(notices)
    words = F.regexp_extract_all(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(WORD), F.lit(0))

    def hit(word: Column, at: Column) -> Column:
        # lower() also folds a few letters beyond ASCII, so what it finds is compared once more.
        exact = lower_ascii(word)
        return F.when(
            F.lower(word).isin(vocabulary) & exact.isin(vocabulary),
            F.struct(exact.alias("word"), at.cast("long").alias("at")),
        )

    def digest(w: Column) -> Column:
        hits = F.array_compact(F.transform(w, hit))
        return F.struct(F.size(w).cast("long").alias("n_words"), hits.alias("hits"))

    once = F.get(F.transform(F.array(words), digest), F.lit(0))
    return docs.select(F.col(f"`{key}`").alias("key"), once.alias("digest")).select("key", "digest.*")


def word_rarity(found: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word over the whole corpus.

    At most one row per template word reaches the driver.
    """
    held = found.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
    counts = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    total = found.count()
    return {word: math.log((1 + total) / (1 + n)) for word, n in counts.items()}


def notice_index(notices: Sequence[Notice], rarity: Mapping[str, float]) -> dict:
    """Postings of every key phrase's rarest words, and the notices they lead to (see ``INDEX``).

    Words that no document holds count as the rarest.
    """
    postings: dict[str, list] = {}
    entries = []
    for number, notice in enumerate(notices):
        words, phrase = notice.text.split(), notice.key.split()
        before = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        rare = sorted(range(len(phrase)), key=lambda i: (-rarity.get(phrase[i], math.inf), i))
        first, other = rare[0], rare[min(1, len(rare) - 1)]
        postings.setdefault(phrase[first], []).append(
            {"notice": number, "offset": first, "other": phrase[other], "gap": other - first}
        )
        weights = [1 + rarity.get(word, 0.0) for word in words]
        entries.append({
            "label": notice.label, "key": notice.key, "phrase": phrase, "before": before,
            "words": words, "weights": [weight / sum(weights) for weight in weights],
        })
    return {"postings": postings, "notices": entries}


def _matches(index: Column, posted: Sequence[str]) -> Column:
    """Array of ``notice``, ``place`` of its key phrase and ``share`` of the notice around it.

    Every word of a notice is a hit, so a key phrase is a run of neighbouring hits.
    """
    hits = F.col("hits")

    def looked_up(hit: Column, i: Column) -> Column:
        def agreed(posting: Column) -> Column:
            other = F.get(hits, i + posting["gap"])
            stands = (other["word"] == posting["other"]) & (other["at"] == hit["at"] + posting["gap"]) & (i >= posting["offset"])
            place = hit["at"] - posting["offset"]
            return F.when(stands, F.struct(posting["notice"].alias("notice"), (i - posting["offset"]).alias("first"), place.alias("place")))

        return F.when(hit["word"].isin(list(posted)), F.transform(F.try_element_at(index["postings"], hit["word"]), agreed))

    def verified(found: Column) -> Column:
        phrase = F.get(index["notices"], found["notice"])["phrase"]
        run = F.slice(hits, found["first"] + 1, F.size(phrase))
        return (F.transform(run, lambda h: h["word"]) == phrase) & (
            F.element_at(run, -1)["at"] == found["place"] + F.size(phrase) - 1
        )

    def weighed(found: Column) -> Column:
        notice = F.get(index["notices"], found["notice"])
        start = found["place"] - notice["before"]
        near = F.slice(hits, F.greatest(found["first"] - notice["before"], F.lit(0)) + 1, F.size(notice["words"]))

        def add(total: Column, hit: Column) -> Column:
            at = (hit["at"] - start).cast("int")
            return total + F.when(F.get(notice["words"], at) == hit["word"], F.get(notice["weights"], at)).otherwise(0.0)

        share = F.least(F.aggregate(near, F.lit(0.0), add), F.lit(1.0))
        return F.struct(found["notice"].alias("notice"), found["place"].alias("place"), share.alias("share"))

    candidates = F.array_compact(F.flatten(F.array_compact(F.transform(hits, looked_up))))
    return F.transform(F.filter(candidates, verified), weighed)


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Licence notices in every document.

    Returns one row per input row: ``key``, ``n_words``, ``matches`` (an array
    with ``label``, ``key_phrase``, ``places`` of the key phrase as word
    positions from 0, and ``share``, the part of the notice found around it,
    weighted by rarity). A null or empty text has no words and no matches;
    repeated rows each get their own result; other columns are left out.
    """
    found = materialize(notice_words(docs, key, text, notices), "license-words")
    rarity = word_rarity(found)
    index = notice_index(notices, rarity)
    constant = F.from_json(F.lit(json.dumps(index)), INDEX)

    def by_notice(index: Column, matches: Column) -> Column:
        def of(number: Column) -> Column:
            own = F.filter(matches, lambda m: m["notice"] == number)
            notice = F.get(index["notices"], number)
            return F.struct(
                notice["label"].alias("label"), notice["key"].alias("key_phrase"),
                F.transform(own, lambda m: m["place"]).alias("places"),
                F.array_max(F.transform(own, lambda m: m["share"])).alias("share"),
            )

        return F.transform(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["notice"]))), of)

    matched = found.select("key", "n_words", _matches(constant, sorted(index["postings"])).alias("matches"))
    return matched.select(F.col("key").alias(key), "n_words", by_notice(constant, F.col("matches")).alias("matches"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the three most used notices' key phrases."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("matches", lambda m: m["key_phrase"].isin(*BASE_KEYS))
    places = F.flatten(F.transform(base, lambda m: m["places"]))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
