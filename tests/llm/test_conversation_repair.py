"""Repairs against a search over all edits, and the digest of a known result."""

from __future__ import annotations

import hashlib
import random
from itertools import product

from feedlens.llm.conversation_repair import BLANK, SOUND, TRUNCATED, cheapest_edits, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"


def sound(roles: str) -> bool:
    rest = roles.removeprefix("s")
    return (rest != "" or roles == "") and rest == "ua" * (len(rest) // 2)


def by_search(turns: list[tuple[str, int]], inserts: int = 2) -> tuple[int, str]:
    """Least cost and letters among all repairs with up to two inserted turns in each place."""
    options = []
    for initial, fault in turns:
        extra = 5 * (fault == TRUNCATED)
        one = [("D", 2, "")]
        if fault in (SOUND, TRUNCATED):
            one += [("K", extra, initial), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
        options += [[("I" * n, 5 * n, "".join(r)) for n in range(inserts + 1) for r in product("ua", repeat=n)], one]
    options.append([("I" * n, 5 * n, "".join(r)) for n in range(inserts + 1) for r in product("ua", repeat=n)])
    best = None
    for edits in product(*options):
        if sound("".join(e[2] for e in edits)):
            found = (sum(e[1] for e in edits), "".join(e[0] for e in edits))
            best = found if best is None else min(best, found)
    return best


def test_cheapest_edits_equal_a_search_over_all():
    pick = random.Random(2)
    cases = [[]] + [[(pick.choice("suax"), pick.choice((SOUND, SOUND, BLANK, TRUNCATED))) for _ in range(n)] for n in (1, 1, 2, 2, 2, 3, 3, 3, 3) for _ in range(3)]
    for turns in cases:
        cost, edits = cheapest_edits(turns)
        assert (cost, "".join(edits)) == by_search(turns, 2 if len(turns) < 3 else 1), turns


def test_report_of_made_up_turns(spark):
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."), (1, 5, "user", " \n"),
        (2, None, None, None), (3, 7, "user", "Why?"), (3, 8, "user", "Because."), (None, 1, "user", "One."), (None, 2, "assistant", "Two."),
    ]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'own' AS part", "'own' AS key", "'own' AS fault")
    conversations = spark.createDataFrame([(1,), (2,), (4,), (4,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, conversations).collect()}
    texts = {
        1: "system:Be kind.\nuser:Hello?\nassistant:Hi.", 2: "", 3: "user:Why?\nassistant:Because.", 4: "", None: "user:One.\nassistant:Two.",
    }
    digest = {key: hashlib.sha256(text.encode()).hexdigest() for key, text in texts.items()}
    assert found == {
        1: (1, 1, 1, 0, 1, 4, "KKKDD", digest[1]),
        2: (0, 1, 0, 0, 0, 2, "D", digest[2]),
        3: (0, 0, 0, 0, 1, 1, "KR", digest[3]),
        4: (0, 0, 0, 0, 0, 0, "", digest[4]),
        None: (0, 0, 0, 0, 0, 0, "KK", digest[None]),
    }
    edits = repaired_turns(turns).where("conv_id = 3").orderBy("step").collect()
    assert [tuple(r)[2:] for r in edits] == [("K", "user", "Why?"), ("R", "assistant", "Because.")]
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0


def test_long_conversation_streams_through(spark):
    turns = spark.range(60_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    row = repair_report(turns).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 60_000)
    lines = "\n".join(f"{('user', 'assistant')[n % 2]}:Turn {n}." for n in range(60_000))
    assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
