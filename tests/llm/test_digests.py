"""Digests on made-up texts: edits stay near, other texts stay far."""
import random

import numpy as np
import pytest

from logvista.llm import digests


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijé") for _ in range(pick.randint(2, 7))) for _ in range(words))


def test_edits_stay_nearer_than_other_texts():
    texts = [prose(i, 150).encode() for i in range(60)]
    own = np.stack([digests.digest(t) for t in texts])
    changed = np.stack([digests.digest(t[:len(t) * 2 // 3] + texts[i - 1][:len(t) // 3]) for i, t in enumerate(texts)])
    near, far = digests.likeness(own, changed), digests.likeness(own, np.roll(own, 1, 0))
    assert near.min() > far.max() and (digests.likeness(own, own) == 1).all()


def test_counts_match_a_plain_loop():
    data = prose(1, 30).encode()
    padded = data + bytes(9)
    want = np.zeros(256, int)
    for i in range(len(data)):
        mixed = (padded[i] * 0x9E3779B1 + padded[i + 4] * 0x85EBCA77 + padded[i + 9] * 0xC2B2AE3D) % 2**32
        want[((mixed ^ (mixed >> 15)) * 0x2C1B3C6D) % 2**32 >> 24] += 1
    assert (digests.triplet_counts(data) == want).all()


def test_fingerprints_in_spark(spark):
    texts = [None, "", "", "é", "a", prose(3, 80), prose(3, 80), "x " * 100_000]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = rows.select("doc_id", digests.fingerprint(rows.text.cast("binary")).alias("own"))
    got = {r.doc_id: r.own for r in prints.collect()}
    assert got[0] is None and got[1] == got[2] and got[5] == got[6] and len({bytes(got[i]) for i in (1, 3, 4, 5, 7)}) == 5
    pairs = prints.alias("a").join(prints.alias("b")).select("a.doc_id", "b.doc_id", digests.fingerprint_likeness("a.own", "b.own"))
    for one, other, near in pairs.collect():
        if got[one] is None or got[other] is None:
            assert near is None
        else:
            two = digests.unpacked([got[one], got[other]])
            assert near == pytest.approx(digests.likeness(two[:1], two[1:])[0]) and 0 <= near <= 1
    assert rows.limit(0).select(digests.fingerprint(rows.text.cast("binary"))).count() == 0
