"""Personal data against plain regular expressions, and other spellings of data that the patterns know."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from feedlens.llm import personal_data
from feedlens.llm.personal_data import KINDS, NOTHING, find_personal_data, fit_field, pattern_spans, respelled

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, found: str) -> bool:
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text: str) -> list[tuple[int, int, int]]:
    found = []
    for n, kind in enumerate(KINDS):
        found += [(m.start(), n, m.end()) for m in re.finditer(PATTERNS[kind], text) if passes(kind, m[0])]
    return sorted(found)


def test_patterns_equal_plain_regular_expressions():
    pick = random.Random(4)
    signs = "0123456789" * 3 + "...--  ++@@ab_%()é\n"
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 60))) for _ in range(20_000)]
    for text in texts:
        assert [(s.start, s.kind, s.end) for s in pattern_spans(text)] == plain(text)
    # Made up: long runs that a backtracking search would never finish.
    assert not any(map(pattern_spans, ("", "1" * 1_000_000, "a" * 1_000_000 + "@", "+1 " + " " * 1_000_000)))
    assert [s.kind for s in pattern_spans("1.2.3.4 and x@y.z")] == [1, 0]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Made-up texts with one or two mentions of invented data each, and numbers that mean nothing."""
    pick, rows = random.Random(8), []
    for n in range(400):
        digits = "".join(pick.choices("0123456789", k=10))
        data = [f"mail{n}.{digits[:3]}@host{n % 7}.example.com", f"10.{n % 200}.{n % 99}.{digits[0]}7", f"+1 ({digits[:3]}) {digits[3:6]}-{digits[6:]}"]
        rows.append(f"Reach me under {pick.choice(data)} before {pick.randint(1, 31)} or see page {pick.randint(1000, 9999999)}.")
    return rows


def test_other_spellings_are_found_and_other_numbers_left_alone(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    potentials = fit_field(docs.where("doc_id < 300"))
    pick, rows, right = random.Random(3), [], {}
    for n, text in enumerate(texts[300:], 300):
        span = pattern_spans(text)[0]
        mention = respelled(text[span.start : span.end], span.kind, pick)
        other = "".join(str(9 - int(c)) if c.isdigit() else "x" if c.isalpha() else c for c in mention)
        rows.append((n, f"{text}\nAgain {mention} but never {other}"))
        right[n] = (KINDS[span.kind], len(text) + 7, len(text) + 7 + len(mention))
    found = find_personal_data(spark.createDataFrame(rows, docs.schema), potentials).collect()
    caught = 0
    for row in found:
        kind, start, end = right[row["doc_id"]]
        assert all(s["kind"] == kind and start <= s["start"] and s["end"] <= end for s in row["further"])
        caught += bool(row["further"])
    assert caught >= 0.95 * len(found)


def test_odd_rows_have_defined_results(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "no number", "c"), (None, "at 1.2.3.4", "d"), (None, "at 1.2.3.4", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known string")
    # Too little to learn from is no failure: only the patterns count then.
    assert fit_field(docs.where("doc_id < 4")) is None
    for potentials in (None, np.zeros((personal_data.FEATURES + 3 * (NOTHING + 1), NOTHING + 1))):
        found = find_personal_data(docs, potentials)
        assert sorted(((r[0], len(r[1]), len(r[2])) for r in found.collect()), key=str) == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (None, 1, 0), (None, 1, 0)]
        assert find_personal_data(docs.limit(0), potentials).count() == 0
