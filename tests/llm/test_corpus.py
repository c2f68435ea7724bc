"""Corpus operators on small rows with nulls, empty texts, ties, repeats and clashing names.

All texts and vectors are made up for the test.
"""
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from logvista.llm import common, lines, mixing, packing, page_text, passages, quality, sharding, simhash, topk, vectors

SCHEMA = "doc_id long, text string, lang string, source string, size int, rank int, row string"


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i, 120) for i in range(8)] + [None, "", "one", prose(1, 120), "x " * 30_000]
    return spark.createDataFrame([(i, t, None if i % 4 == 3 else "en", None if i % 3 == 2 else f"s{i % 3}", 5, 6, "z")
                                  for i, t in enumerate(texts)], SCHEMA).cache()


def test_mixing_takes_near_the_target(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    assert sum(r.target for r in {r.row.source: r for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_reshare_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 20 and got[None] == 0 and got["c"] == pytest.approx(2995 * 2 / 3) and got["b"] == pytest.approx(2995 / 3)


def test_best_fit_plan_matches_single_placing():
    pick = random.Random(5)
    items = sorted((pick.randint(1, 50) for _ in range(400)), reverse=True)
    bins = []
    for size in items:
        fits = [i for i, left in enumerate(bins) if left >= size]
        at = min(fits, key=lambda i: bins[i]) if fits else len(bins)
        bins += [50] * (not fits)
        bins[at] -= size
    plan = packing.packing_plan({s: items.count(s) for s in set(items)}, 50)
    used = max(r.bin + -(-(items.count(r.length) - r.first) // r.each) for r in plan.itertuples() if r.offset == 0)
    assert used == len(bins)
    places = sharding.best_fit_decreasing(np.array(items), 50)
    assert places.max() + 1 == len(bins)


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, 512)
    whole = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.ids)
    tokenizer = Tokenizer.from_file(path)
    for r in docs.collect():
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(whole[r.doc_id], "<u4").tolist() == want
    ends = {}
    for r in packing.pack_pieces(pieces, 512).orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512


def test_odd_words_encode_like_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = packing.WordEncoder(path)
    for text in ("It's. A|B || end.. x,, Ünï. <|endoftext|> <|ENDOFTEXT|> é.  y z\x1cq", ".", ", .", "DON'T, 12.5."):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == want


def test_random_words_encode_like_the_whole_text(monkeypatch):
    """Capitals that grow in small letters, combining marks, digits and marks in any order; the word tables turn over."""
    monkeypatch.setattr(packing, "CACHED_WORDS", 400)
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = np.random.default_rng(5)
    signs = list("aabbesStT'..,;!?&$)(| \t\n\u00a0\u0130\u00e9\u0301\u03a3\u00df1\u00b2\u0660\u4e2d\u037e-<>")
    for _ in range(60):
        texts = ["".join(rng.choice(signs, 200)) for _ in range(5)]
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])] == want


def test_fingerprint_groups(spark, docs):
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert len(got) == 13 and got[11].component_id == 1
    assert got[8].fingerprint == got[9].fingerprint == 0 and got[9].component_id == 8
    pick = np.random.default_rng(3)
    base = pick.integers(-2**63, 2**63, 40)
    values = np.concatenate([base, base ^ 7, base ^ 15, base ^ (1 << 40)])
    rows = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    for most in (simhash.TILE_ROWS, 7, 1):
        found = common.connected_components(simhash.fingerprint_links(rows, rows=most))
        label = {int(v): int(v) for v in values} | {r.node: r.component for r in found.collect()}
        assert all(len({label[int(b ^ k)] for k in (0, 7, 15, 1 << 40)}) == 1 for b in base) and len(set(label.values())) == 40


def test_fingerprints_of_one_full_tile_meet_in_parts(spark):
    pick = np.random.default_rng(5)
    ones = np.array([sum(1 << int(i) for i in pick.choice(9, 3, replace=False)) for _ in range(300)], np.int64)
    values = np.unique(ones | (ones[::-1] << 16))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    a, b = np.nonzero(near)
    want = values[common.smallest_reachable(len(values), a, b)]
    rows = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = {r.node: r.component for r in common.connected_components(simhash.fingerprint_links(rows, 2, 20)).collect()}
    assert [found.get(int(v), int(v)) for v in values] == want.tolist() and len(found) > 20


def test_first_of_each_group_keeps_documents_without_id(spark):
    rows = [(1, prose(1, 50)), (2, prose(1, 50)), (None, prose(2, 50)), (3, prose(3, 50)), (4, None), (5, "")]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in kept} == {1, None, 3, 4}


def test_repeated_lines_go_once(spark):
    shared = "\n".join(prose(100 + i, 6) for i in range(150))
    rows = [(1, "first\n" + shared + "\nlast"), (2, "other\n" + shared + "\nend"), (3, None), (4, ""), (5, "a\nb"), (6, shared)]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].text for i in (1, 3, 4, 5)] == [dict(rows)[i] for i in (1, 3, 4, 5)]
    assert got[2].removed_lines > 90 and got[2].text.startswith("other\n") and got[2].text.endswith("\nend")


def test_shared_passage_inside_other_texts(spark):
    passage = prose(7, 51)
    rows = [(i, f"{prose(200 + i, 40 + i)} {passage} {prose(300 + i, 60)}") for i in range(4)]
    rows += [(i, prose(i, 200)) for i in range(10, 20)] + [(30, None), (31, "")]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1, 2, 3} and {r.doc_id for r in got if r.removed} == {1, 2, 3}
    assert all(dict(rows)[r.doc_id][r.start:r.start + r.length] in passage for r in got)


def test_every_copied_passage_is_found(spark):
    rows = []
    for i in range(300):
        passage = prose(5000 + i, 50)
        rows += [(2 * i + k, f"{prose(6000 + 2 * i + k, 70)} {passage} {prose(7000 + 2 * i + k, 70)}") for k in (0, 1)]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.removed} == set(range(1, 600, 2))


def test_paragraphs_beyond_the_first_are_compared():
    pick = np.random.default_rng(3)
    key = np.repeat([5, 6], [9, 4000])
    sketch = pick.integers(0, 1 << 62, len(key))
    sketch[1:9] = sketch[0] ^ (1 << np.arange(8))
    sketch[[3000, 2500]] = sketch[[50, 70]] ^ [0b1111, (1 << 60) + (1 << 40) + (1 << 20) + 1]
    pairs = {(min(p), max(p)) for p in zip(*(x.tolist() for x in passages.neighbour_pairs(key, sketch, np.full(len(key), 2))))}
    assert {(i, j) for j in range(9) for i in range(j)} | {(50, 3000), (70, 2500)} == pairs


def test_all_paragraphs_of_a_frequent_band_value_are_compared(spark):
    """Rows 0 and 1 differ in ten bits spread over the sketch, and thousands of others lie between them in any order."""
    pick = np.random.default_rng(4)
    sketch = pick.integers(0, 1 << 62, 3000)
    sketch[1] = sketch[0] ^ sum(1 << i for i in range(0, 60, 6))
    rows = [(i, i, 0, 9, 50, int(s), 7) for i, s in enumerate(sketch)]
    hashed = spark.createDataFrame(rows, "whole long, doc_id long, start int, length int, size int, sketch long, k0 long")
    bits = np.bitwise_count(sketch[:, None] ^ sketch[None, :])
    want = {(int(a), int(b)) for a, b in np.argwhere(bits <= 100 / 9) if a < b}
    assert (0, 1) in want
    for most in (passages.PART_ROWS, 700):
        found = [tuple(r) for r in passages.colliding_paragraphs(hashed, 1, 0.8, most).collect()]
        assert set(found) == want and len(found) == len(want)


def test_near_copies_bring_few_pairs(spark):
    """A group of near copies is linked by one pair for each but the first, and texts that only look alike are not linked."""
    words = prose(41, 60).split()
    texts = [" ".join([*words[:i], "CHANGED", *words[i + 1:]]) for i in (0, 1, 2, 57, 58, 59)] * 50
    rows = [(i, f"{text} {prose(12_000 + i, 1)}{i}") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lines = passages.merged_paragraphs(passages.hashed_paragraphs(docs, 3)).where("size > 30")
    compared = lines.join(docs.selectExpr("doc_id", "binary(text) AS body"), "doc_id")
    for distinct in (lines, compared):
        pairs = passages.colliding_paragraphs(distinct, 3, 0.8).collect()
        assert 299 <= len(pairs) <= 3 * 299
        assert common.smallest_reachable(300, *paired_documents(pairs, lines)).max() == 0


def paired_documents(pairs, lines):
    doc = {r.whole: r.doc_id for r in lines.collect()}
    return np.array([(doc[r.whole], doc[r.other_whole]) for r in pairs]).T


def test_links_are_compared_until_all_are_known():
    """Components equal those of all pairs that are alike, though few of them are compared."""
    pick = np.random.default_rng(8)
    group = pick.integers(0, 9, 200)
    a, b = np.triu_indices(200, 1)
    asked = []

    def alike(x, y):
        asked.append(len(x))
        return group[x] == group[y]

    label = passages.linked(np.arange(200), a, b, alike)
    assert label.tolist() == [int(np.flatnonzero(group == g)[0]) for g in group] and sum(asked) < len(a)


def test_texts_are_compared_exactly():
    texts = [prose(60, 40), prose(60, 40).upper(), prose(60, 40) + " more", prose(61, 40), "a b"]
    alike = passages.exact_comparison([t.encode() for t in texts], 0.97)
    assert alike(np.array([0, 0, 0, 4]), np.array([1, 2, 3, 4])).tolist() == [True, True, False, False]


def five_word_similarity(one, other):
    a, b = ({tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in (one, other))
    return len(a & b) / len(a | b)


def test_near_copies_of_paragraphs_are_found(spark):
    """Each pair of documents shares one line in which one word was changed; short lines repeat as they are."""
    pick, rows, pairs = random.Random(11), [], []
    for i in range(150):
        words = prose(8000 + i, pick.randint(55, 90)).split()
        changed = [*words]
        changed[pick.randrange(len(words))] = "CHANGED"
        for k, line in enumerate((words, changed)):
            rows.append((2 * i + k, f"{prose(9000 + 2 * i + k, 40)}\n{' '.join(line)}\n{prose(9500 + 2 * i + k, 30)}"))
        pairs.append((2 * i + 1, five_word_similarity(" ".join(words), " ".join(changed))))
    rows += [(1000 + i, f"{prose(10_000 + i, 30)}\n{prose(77, 20)}") for i in range(20)] + [(None, prose(77, 20)), (1, None)]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("removed").collect()
    found = {r.doc_id for r in got}
    alike = [doc for doc, similarity in pairs if similarity >= 0.8]
    assert len(alike) > 100 and len(found.intersection(alike)) >= 0.95 * len(alike)
    assert found >= set(range(1001, 1020)) and not found & {1000, *range(0, 300, 2)}
    assert {dict(rows)[r.doc_id][r.start:r.start + r.length] for r in got if r.doc_id > 1000} == {prose(77, 20)}


def test_quality_rejects_junk(spark):
    rows = [(i, prose(i, 80), "en") for i in range(200)] + [(300, "$$ %% ## " * 60, "en"), (301, None, "en"), (302, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs, docs.where("doc_id < 150").select("doc_id")).collect()}
    assert 300 not in kept and {301, 302} <= kept and len(kept) > 185
    assert quality.keep_good_documents(docs, docs.limit(0).select("doc_id")).count() == len(rows)


def texts_in_and_out_of_order(spark):
    """Documents 0 to 219 follow a common order of words; those from 1000 have the same words in any order."""
    pick = random.Random(4)
    words = [f"{prose(900 + i, 1)}{i}" for i in range(60)]

    def walk(at):
        for _ in range(80):
            yield words[at]
            at = (7 * at + pick.randrange(3)) % 60

    rows = [(i, " ".join(walk(i % 60))) for i in range(220)]
    rows += [(1000 + i, " ".join(pick.sample(text.split(), 80))) for i, text in rows[:40]]
    return spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")


def test_quality_sees_the_order_of_words(spark):
    """Texts of ordinary words in an order that no trusted text has are left out."""
    docs = texts_in_and_out_of_order(spark)
    kept = {r.doc_id for r in quality.keep_good_documents(docs, docs.where("doc_id < 200").select("doc_id")).collect()}
    assert len(kept) > 210 and max(kept) < 1000


def test_pipeline_leaves_out_words_without_order(spark, tmp_path):
    docs = texts_in_and_out_of_order(spark)
    labels = docs.selectExpr("doc_id", "int(doc_id < 200) AS quality", "0 AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()}
    assert len(kept) > 210 and max(kept) < 1000


def discounted(counts):
    """Each count with the discount of modified Kneser-Ney smoothing, in plain Python."""
    k = [sum(n == i for n in counts.values()) for i in range(5)]
    y = k[1] / (k[1] + 2 * k[2]) if k[1] + k[2] else 0.5
    cut = [min(i - 0.01, max(0.01, i - (i + 1) * y * k[i + 1] / k[i] if k[i] else i / 2)) for i in (1, 2, 3)]
    return {g: (n, cut[min(n, 3) - 1]) for g, n in counts.items()}


def test_surprise_matches_plain_kneser_ney(spark):
    trained = ["a b c a b d a c", "b c a", "a a b", None, "d c b a b c", "e"] * 2 + ["f a b", "c d"]
    split = lambda text: ["<", *(text or "").split(), ">"]
    pairs = discounted(Counter(p for t in trained for p in zip(split(t), split(t)[1:])))
    words = discounted(Counter(w for _, w in pairs))
    total = sum(n for n, _ in words.values())
    unknown = sum(lost for _, lost in words.values()) / total / (len(words) + 1)

    def chance(before, word):
        n, lost = words.get(word, (0, 0))
        lower = (n - lost) / total + unknown
        after = [v for (b, _), v in pairs.items() if b == before]
        n, lost = pairs.get((before, word), (0, 0))
        seen = sum(n for n, _ in after)
        return (n - lost + sum(lost for _, lost in after) * lower) / seen if seen else lower

    assert sum(chance("a", w) for w in [*words, "unknown"]) == pytest.approx(1)
    texts = ["a b", "x", "", None, "C x a a", "a b", "e e f"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = quality.kneser_ney_model(quality.pair_counts(spark.createDataFrame([(t,) for t in trained], "text string")))
    want = {(len(split(t)) - 2, round(-sum(math.log(chance(*p)) for p in zip(split(t), split(t)[1:])), 4))
            for t in ((t or "").lower() for t in texts)}
    got = quality.surprise(docs, *model).collect()
    assert len(got) == 5 and {(r["size"], round(r.nats, 4)) for r in got} == want


def test_shards_keep_groups_together(spark):
    rows = [(i, i % 97 + 1, i % 300) for i in range(3000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, size long, group_key long"), 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.01 * sizes.mean() and got.groupby("group_key")["shard"].nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_large_groups_leave_no_shard_empty(spark):
    rows = [(i, 100, 7 if i < 1000 else i) for i in range(3000)] + [(3000 + i, 150, 8) for i in range(200)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, size long, group_key long"), 16).toPandas()
    sizes = got.groupby("shard")["size"].sum().sort_values()
    assert len(sizes) == 16 and sizes.iloc[-1] == 100_000 and sizes.iloc[-2] == 30_000
    assert sizes.iloc[:-2].max() < 1.02 * sizes.iloc[:-2].min()
    assert np.bincount(sharding.equal_shards(np.full(17, 5), 16)).min() == 1


def test_vectors_match_brute_force(spark):
    pick = np.random.default_rng(1)
    base = pick.normal(size=(60, 16))
    data = np.concatenate([base, base[:30] + 0.1 * pick.normal(size=(30, 16)), base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(data)] + [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, data[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    same = np.arange(len(data)) % 2
    want = ((unit @ unit.T >= 0.93) & (same[:, None] == same)).sum(1) - 1
    links = np.array([got[i].n_links for i in range(len(data))])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum() and all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903))


def test_top_products_match_brute_force(spark):
    data = np.random.default_rng(2).integers(-9, 9, (300, 8)).astype(float)
    table = spark.createDataFrame([(i, (v / 1024).tolist()) for i, v in enumerate(data)] + [(300, None), (400, [float("inf")] * 8)],
                                  "vec_id long, embedding array<double>")
    rows = topk.scaled(table)
    got = topk.top_products(rows.where("vec_id % 100 = 0"), rows).orderBy("query_id", "rank").collect()
    for q in (0, 100, 200):
        scores = data @ data[q]
        want = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        assert [(r.vec_id, r.score) for r in got if r.query_id == q] == [(i, scores[i]) for i in want]


def test_page_layout():
    html = """<title>no</title><p>One<p>two &amp; <b>three</b><ul><li>a<li>b<ol><li>c</ol></ul><div hidden>no</div>
    <table><tr><th>k<th>value<tr><td>long key<td>1</table><script>no</script><span style="display:none">no</span>end"""
    want = "One\n\ntwo & three\n\n- a\n- b\n  1. c\n\nk         value\nlong key  1\n\nend"
    assert page_text.page_text(html) == want
    assert page_text.page_text(None) is None and page_text.page_text("") == ""
    assert page_text.page_text("<div>" * 50_000 + "deep") == "deep"


def test_tree_search_matches_brute_force_with_small_leaves(monkeypatch):
    monkeypatch.setattr(topk, "LEAF", 3)
    monkeypatch.setattr(topk, "SCORED_ROWS", 8)
    random = np.random.default_rng(0)
    for _ in range(30):
        data = random.integers(-3, 4, (random.integers(1, 200), random.integers(1, 5))).astype(float)
        ids, k = random.integers(0, 150, len(data)), int(random.integers(1, 12))
        asked, first = np.unique(ids[: len(ids) // 2 + 1], return_index=True)
        got = topk.search(asked, data[first], ids, data, k)
        want = []
        for name, query in zip(asked, data[first]):
            scores = [(-int(query @ row), int(i)) for i, row in zip(ids, data) if i != name]
            want += [(int(name), i, -s) for s, i in sorted(scores)[:k]]
        assert sorted(map(tuple, got.to_numpy().tolist())) == sorted(want)


def test_near_copies_in_one_large_cell_are_all_linked(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_VECTORS", 50)
    monkeypatch.setattr(vectors, "COMPARED_PAIRS", 1000)
    draw = np.random.default_rng(3)
    data = np.concatenate([draw.normal(size=8) + 0.15 * draw.normal(size=(300, 8)), draw.normal(size=(200, 8))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    found = np.array([r.n_links for r in got.orderBy("vec_id").collect()])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum() and want.max() > 100
