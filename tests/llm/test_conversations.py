"""Repairs of made-up conversations against an exhaustive search."""
import random
import re

import numpy as np

from logvista.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(kinds):
    """Least (cost, audit) by trying every edit of every row, with up to two insertions between rows."""
    best = []

    def go(at, cost, audit, initials, inserted):
        if cost > 4 * len(kinds):  # what deleting all rows costs
            return
        if at == len(kinds) and re.fullmatch("(s?(ua)+)?", initials):
            best.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                go(at, cost + 3, audit + "I", initials + role, inserted + 1)
        if at == len(kinds):
            return
        go(at + 1, cost + 4, audit + "D", initials, 0)
        if kinds[at] != c.MUST_GO:
            extra = 3 * (kinds[at] // 4)
            go(at + 1, cost + extra, audit + "K", initials + "suaz"[kinds[at] % 4], 0)
            for role in "ua":
                go(at + 1, cost + 3 + extra, audit + "R", initials + role, 0)

    go(0, 0, "", "", 0)
    return min(best)


def test_audits_match_exhaustive_search():
    pick = np.random.default_rng(4)
    rows = [pick.integers(0, 9, pick.integers(0, 5)) for _ in range(150)]
    cost, audits = c.cheapest_audits(np.concatenate(rows), np.array([len(r) for r in rows]))
    assert list(zip(cost.tolist(), audits)) == [cheapest(r.tolist()) for r in rows]


def test_long_conversations_join_their_parts():
    cost, audits = c.cheapest_audits(np.array([1, 2] * 500 + [3]), np.array([1000, 1]))
    assert cost.tolist() == [0, 4] and audits == ["K" * 1000, "D"]


def test_report_and_repair(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 4, "assistant", "Good day. "),
            (2, None, None, None), (2, None, "user", " \t"), (3, 5, "tool", "cut off"), (3, 7, "user", "Why?"),
            (None, 0, "user", "Who?"), (None, 1, "assistant", "x" * 100_000 + "."), (4, 2, "user", "é?"), (4, 2, "assistant", "ü!")]
    messages = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    report, repaired = c.repair_conversations(messages)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got[1] == (2, 0, 1, 0, 1, 4, "KDKK") or got[1] == (2, 0, 1, 0, 1, 4, "KKDK")
    assert got[2] == (0, 2, 0, 0, 1, 8, "DD") and got[3] == (1, 0, 0, 1, 1, 7, "DKI") and got[None] == (0, 0, 0, 0, 0, 0, "KK")
    texts = {}
    for r in repaired.collect():
        assert r.place == len(texts.setdefault(r.conv_id, []))
        texts[r.conv_id].append((r.role, r.text))
    assert texts[1] == [("system", "Be kind."), ("user", "Hello!"), ("assistant", "Good day. ")]
    assert 2 not in texts and texts[3] == [("user", "Why?"), ("assistant", "")] and len(texts[None][1][1]) == 100_001
    assert c.repair_conversations(messages.limit(0))[1].count() == 0


def test_repaired_roles_take_turns(spark):
    pick = random.Random(1)
    rows = [(i % 40, pick.choice([None, *range(9)]), pick.choice(["system", "user", "assistant", "", "usher"]), pick.choice(["a.", "b", "", "c!", "d?"]))
            for i in range(400)]
    report, repaired = c.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    initials = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        initials[r.conv_id] = initials.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("s?(ua)+", text) for text in initials.values())
    assert all(len(r.audit) - r.audit.count("D") == len(initials.get(r.conv_id, "")) for r in report.collect())
