"""Aligned tokens of made-up texts against a plain loop over whole texts."""
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logvista.llm import alignment

TEXTS = [None, "", " ", "a", "one two  three", " lead", "trail ", "line\nbreak\r\n\tand tab", "a▁b c", "<|endoftext|> <s> </s> <0x0A> <unk>",
         "naïve café 日本語 text", " x   y", "😀 it's don't I'LL", "x\x1c y \x85 z", "12 345,678.90", "\x00 nul", "é ﻿bom", "same words", "same words",
         "x " * 3000 + "end", "нет 中文字符串没有空格" * 20]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts):
    first, second = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    # The usual order of byte characters: printable ones stand for themselves, the others follow from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    aligned, links = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        ta = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        tb = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(ta) != whole or b"".join(tb) != whole:
            aligned.append(None)
            continue
        ends_a, ends_b = np.cumsum([*map(len, ta)]).tolist(), np.cumsum([*map(len, tb)]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        own = [(a[i], b[j]) for i, e in enumerate(ends_a) for j, f in enumerate(ends_b) if max(e - len(ta[i]), f - len(tb[j])) < min(e, f)]
        links.update(own)
        aligned.append((len(a), len(b), ";".join(groups), own))
    best = {}
    for (_, b), n in links.items():
        best[b] = max(n, best.get(b, 0))
    return [(0, 0, 0, 0, "", 0, 0) if x is None else (
        x[0], x[1], x[2].count(";") + 1, len(x[3]), x[2], sum(links[p] == best[p[1]] for p in x[3]), sum(links[p] for p in x[3])) for x in aligned]


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeéß.,'0A") for _ in range(pick.randint(1, 9))) for _ in range(words))


@pytest.mark.parametrize("table_bytes", [alignment.TABLE_BYTES, 4000])
def test_documents_match_a_plain_loop(spark, monkeypatch, table_bytes):
    texts = TEXTS[:-2] + ["x " * 60 + "end", TEXTS[-1][:90]] + [prose(i, 40) for i in range(40)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(7)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(frame, *files(), table_bytes=table_bytes).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b c")] * 3 + [(None, "a b"), (1, None)], "doc_id long, text string")
    for size in (alignment.TABLE_BYTES, 16):
        got = sorted((tuple(r) for r in alignment.align_documents(frame, *files(), table_bytes=size).collect()), key=str)
        assert len(got) == 5 and got[1] == got[2] == got[3] and got[1][7] == 4 + 4 + 3
    assert alignment.align_documents(frame.limit(0), *files()).count() == 0


def test_vectors_are_added_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    frame = spark.createDataFrame([(i, f"a b{i % 5}") for i in range(60)], "doc_id long, text string").repartition(9)
    got = alignment.align_documents(frame, *files()).collect()
    want = expected([f"a b{i % 5}" for i in range(60)])
    assert {r.doc_id: r.count_sum for r in got} == {i: w[-1] for i, w in enumerate(want)}


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**62, 50_000))
    parts = [keys[:100], keys[:0], keys[100:]]
    made = [alignment.PerfectHash.of(p) for p in parts]
    assert sorted(made[2].number(parts[2]).tolist()) == list(range(len(parts[2])))
    whole = alignment.PerfectHash.joined([m.sizes[:, 0] if len(m.sizes) else m.sizes.ravel() for m in made], [m.words for m in made])
    shard = np.repeat([0, 1, 2], [len(p) for p in parts])
    assert sorted(whole.number(keys, shard).tolist()) == list(range(len(keys))) and len(whole.words) * 64 < 5 * len(keys)
