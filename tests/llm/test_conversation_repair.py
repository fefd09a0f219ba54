"""Conversation repair against a plain search over all edits, on made-up turns."""

import hashlib
from itertools import product

import numpy as np
import pytest

from aidlens.llm import conversation_repair as C

STRINGS = ["".join(p) for n in range(4) for p in product("xsuaoUA", repeat=n)]


def plain_repair(symbols):
    """Cost and edits by trying every edit of every turn, with whole strings compared."""
    def inserted(ways):
        ways = dict(ways)
        for _ in range(4):
            for state, (cost, edits) in list(ways.items()):
                after = "a" if state == "u" else "u"
                if (cost + 5, edits + "I") < ways.get(after, (np.inf,)):
                    ways[after] = cost + 5, edits + "I"
        return ways

    ways = {"": (0, "")}  # last role: "", "s", "u" or "a"
    for symbol in symbols:
        after = {}
        for last, (cost, edits) in inserted(ways).items():
            role, extra = symbol.lower(), 5 * symbol.isupper()
            due = "a" if last == "u" else "u"
            tries = [(last, 2, "D")]
            if symbol != "x":
                tries.append((due, 1 + extra, "R"))
                if role == due or (role == "s" and last == ""):
                    tries.append((role, extra, "K"))
            for state, price, letter in tries:
                after[state] = min(after.get(state, (np.inf,)), (cost + price, edits + letter))
        ways = after
    return min(way for state, way in inserted(ways).items() if state in ("", "a"))


def test_cheapest_edits_equal_a_plain_search():
    rng = np.random.default_rng(3)
    long = ["".join(rng.choice(list(C.SYMBOLS), rng.integers(5, 60), p=[.1, .05, .3, .3, .05, .02, .08, .08, .02])) for _ in range(300)]
    strings = STRINGS + long + ["ua" * 500, "u" * 333, "saau" * 100 + "x"]
    found = C.cheapest_edits(strings)
    assert {s: found[s] for s in strings} == {s: plain_repair(s) for s in strings}


def test_grammar_restores_its_strings():
    strings = ["uaua" * 20, "u" * 37, "sua" * 9, "x"]
    rules, short = C.compress(strings)
    assert rules and sum(map(len, short)) < sum(map(len, strings)) / 3

    def spelled(symbol):
        if symbol < len(C.SYMBOLS):
            return C.SYMBOLS[symbol]
        return "".join(map(spelled, rules[symbol - len(C.SYMBOLS)]))

    assert ["".join(map(spelled, part)) for part in short] == strings


# Made-up turns: (conversation, turn, role, text).
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut of"), (2, 4, "assistant", "Two."),
    (3, None, "user", None), (3, 5, None, "Who?"), (3, 6, "assistant", " \n"),
    (4, 1, "assistant", "Only this."), (None, 1, "user", "No conversation."),
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, 7) for t in TURNS], "conv_id long, turn long, role string, text string, audit int")
    report, repaired = C.repair(turns.repartition(3))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 2, 4, "KDDK"), 3: (0, 2, 0, 0, 2, 6, "DDD"),
        4: (0, 0, 0, 0, 0, 2, "D")}
    rows = {}
    for r in sorted(repaired.collect()):
        rows.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert rows == {1: ["system:Be brief.", "user:Hello?", "assistant:Hello."], 2: ["user:One.", "assistant:Two."]}
    digests = {r.conv_id: r.sha256 for r in C.conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(x).encode()).hexdigest() for i, x in rows.items()}


def test_no_turns(spark):
    report, repaired = C.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert report.count() == repaired.count() == C.conversation_digests(repaired).count() == 0


def test_an_inserted_turn_is_empty():
    assert C.repaired_order("uua", [b"1", b"2", b"3"], "KIKK") == [
        {"key": b"1", "role": None}, {"key": None, "role": "assistant"}, {"key": b"2", "role": None}, {"key": b"3", "role": None}]


@pytest.mark.parametrize("symbols, expected", [("", (0, "")), ("s", (2, "D")), ("u", (2, "D")), ("ua", (0, "KK")), ("au", (2, "RR"))])
def test_small_cases(symbols, expected):
    assert C.cheapest_edits([symbols])[symbols] == expected
