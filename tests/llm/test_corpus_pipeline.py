"""All stages of the corpus pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from feedlens.llm import sentence_pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars int, deleted_lines string"


def prose(seed: int, lines: int = 8) -> str:
    """Made-up English sentences with stop words in them."""
    pick = random.Random(seed)
    return "\n".join(
        "The " + " ".join(pick.choice(("the", "of", "and", "to", "in")) if n % 3 == 0 else "".join(pick.choices("abcdefghilmnorstu", k=6)) for n in range(11)) + "."
        for _ in range(lines)
    )


def test_pipeline_keeps_clean_text_once(spark, scratch):
    texts = {n: prose(n) for n in range(40)}
    notice = prose(500, 5)
    rows = [(n, text, "en", "ab"[n % 2], len(text), "own") for n, text in texts.items()]
    rows += [(100 + n, f"{notice}\n{prose(200 + n)}", "en", "a", 0, "own") for n in range(5)]
    # An exact copy, a repeated row, an empty, a null and a junk text.
    rows += [(200, texts[3], "en", "a", 0, "own"), rows[0], (201, "", "en", "a", 0, None), (202, None, None, None, None, None), (203, "$ " * 200, "en", "b", 0, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns[:6] == [c.split()[0] for c in DOCS.split(", ")]
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert not by_id.keys() & {200, 201, 202, 203}
    assert all(by_id[n]["text"] == texts[n] and by_id[n]["deleted_lines"] == "own" for n in texts if n in by_id)
    assert len([n for n in texts if n in by_id]) >= 30
    assert all((notice in by_id[n]["text"]) == (n == 100) for n in range(100, 105) if n in by_id)
    model = sentence_pieces.read_model()
    decoded = found.select("text", sentence_pieces.decoded(spark, "pieces", model).alias("decoded"))
    assert decoded.where("text <> decoded").count() == 0


def test_pipeline_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
