"""Licence notices in random texts against a plain search for their key phrases."""

from __future__ import annotations

import io
import random
import re
from contextlib import redirect_stdout

from feedlens.llm.license_scan import NOTICES, WORD, Notice, scan_licenses


def plain_places(text: str | None, phrase: str) -> list[int]:
    words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    wanted = phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


def made_up_texts(notices, n: int) -> list[tuple[int, str | None]]:
    """Texts of whole notices, pieces of them, and single words of theirs."""
    rnd = random.Random(12)
    vocabulary = sorted({word for notice in notices for word in notice.text.split()})
    rows = [(0, None), (1, ""), (2, " .,; "), (3, "MIT"), (4, "K under the MIT license")]
    for doc in range(5, n):
        words = []
        for _ in range(rnd.randint(1, 12)):
            source = rnd.choice(notices).text.split()
            at = rnd.randrange(len(source))
            words += rnd.choice([source, source[at:], source[:at], notices[0].key.split(), [rnd.choice(vocabulary)], ["another", "word"]])
        rows.append((doc, rnd.choice([" ", ", ", "\n"]).join(w.upper() if rnd.random() < 0.2 else w for w in words)))
    return rows


def check(spark, notices, rows):
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices=notices)
    got = {row["doc_id"]: [(m["label"], m["key_phrase"], m["places"]) for m in row["matches"]] for row in found.collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        places = [(notice.label, notice.key, plain_places(text, notice.key)) for notice in notices]
        assert got[doc] == [match for match in places if match[2]], text
    return found


def test_places_equal_a_plain_search(spark):
    check(spark, NOTICES, made_up_texts(NOTICES, 400))


def test_phrases_that_repeat_words_or_have_only_one(spark):
    notices = (Notice("a", "x go go stop go go", "go go stop go"), Notice("b", "copyleft", "copyleft"), Notice("c", "go go", "go go"))
    check(spark, notices, made_up_texts(notices, 300))


def test_whole_notices_weigh_one_and_parts_less(spark):
    notice = next(n for n in NOTICES if n.label == "isc")
    rows = [(1, f"Copyright holder. {notice.text}"), (2, f"we say: {notice.key}"), (3, f"{notice.key} and {notice.text}")]
    shares = {r["doc_id"]: r["matches"][0]["share"] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert abs(shares[1] - 1) < 1e-9 and abs(shares[3] - 1) < 1e-9 and 0 < shares[2] < 0.9


def test_many_long_notices_add_no_expressions(spark):
    rnd = random.Random(3)
    words = [f"w{n}" for n in range(500)]
    many = []
    for n in range(150):
        text = [rnd.choice(words) for _ in range(200)]
        many.append(Notice(f"licence-{n}", " ".join(text), " ".join(text[90:100])))
    found = check(spark, many, made_up_texts(many, 40))
    plan = io.StringIO()
    with redirect_stdout(plan):
        found.explain()
    assert "from_json" not in plan.getvalue()
