"""Repeated runs of made-up lines against a plain search for repeated pairs."""
import random

import pytest

from logvista.llm import lines


def expected(texts):
    """Take out every two neighbouring lines that stand together in an earlier document or further up."""
    seen, out = set(), []
    for text in texts:
        own = text.split("\n")
        gone = set()
        for i, pair in enumerate(zip(own, own[1:])):
            if pair in seen:
                gone |= {i, i + 1}
            seen.add(pair)
        out.append("\n".join(line for i, line in enumerate(own) if i not in gone))
    return out


def test_runs_match_a_plain_search(spark):
    pick = random.Random(5)
    runs = [[f"shared {i} {j}" for j in range(pick.randint(2, 6))] for i in range(12)]
    texts = []
    for doc in range(80):
        own = []
        for part in range(pick.randint(1, 6)):
            own += pick.choice(runs) if pick.random() < .3 else [f"own {doc} {part}"]
        texts.append("\n".join(own))
    texts += texts[:20] + ["single", "single"]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, key string, removed_lines int")
    got = lines.drop_repeated_lines(docs.repartition(6)).orderBy("doc_id").collect()
    assert [r.text for r in got] == expected(texts) and got[0].key == "clash"
    assert all(r.text == "" for r, t in zip(got[80:100], texts) if "\n" in t) and got[-1].text == "single"


@pytest.mark.parametrize("mean_lines", [1, 4])
def test_copies_end_up_empty_at_any_density(spark, mean_lines):
    text = "\n".join(f"line {i}" + "\n" * (i % 4) for i in range(60))
    rows = [(None, text), (1, text), (2, "top\n" + text + "\nend"), (3, None), (4, ""), (5, "\n\n\n"), (5, "\n\n\n"), (6, "\n\n\n")]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), mean_lines).collect()
    by_id = {r.doc_id: r.text for r in got}
    assert len(got) == 8 and by_id[None] == text and by_id[1] == "" and by_id[3] is None and by_id[4] == ""
    assert by_id[2].startswith("top") and by_id[2].rstrip("\n").endswith("end") and len(by_id[2]) < 200
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
