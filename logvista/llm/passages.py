"""Find passages that several documents share, by MinHash banding of paragraphs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logvista.llm.common import (LOWER, beside_text, connected_components, in_small_batches, key_runs, per_batch,
                                 smallest_reachable, stored, table)

SHINGLE_WORDS = 5
LEAST_JACCARD = 0.8
#: Chance that two paragraphs at the least similarity share a band.
TARGET_RECALL = 0.99
#: Words of a window, and the longest way from one window's start to the next one's.
WINDOW_WORDS = 26
MOST_STEP = 24
#: Where more paragraphs share a band value, or longer ones, they meet in several tasks, so many of each part at a time.
PART_ROWS = 1 << 14
PART_SHINGLES = 1 << 20
#: Pairs compared at once.
COMPARED_PAIRS = 1 << 20

PLACE = "whole long, doc_id long, start int, length int"


def bands_needed(similarity: float = LEAST_JACCARD, recall: float = TARGET_RECALL, rows: int = 1) -> int:
    """Fewest bands of so many MinHash values for which a similar pair shares one with the given chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers (a finalizer of multiplications and shifts)."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, from the words' hashes."""
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x100000001B3) + words[i:i + count]
    return _mixed(total)


def _windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest value of each run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def window_starts(shingles: np.ndarray) -> np.ndarray:
    """Word positions at which windows start, chosen by the text around them alone.

    These are the places of the least shingle hash in each run of ``MOST_STEP``
    shingles (of equal neighbours, the first). A passage copied into another
    document keeps its starts, so one of 50 words or more brings at least one whole
    window along. The last start leaves room for a whole window.
    """
    room = len(shingles) - WINDOW_WORDS + SHINGLE_WORDS
    if room <= 0:
        return np.empty(0, np.int64)
    least = _windows(shingles, min(MOST_STEP, len(shingles)), np.minimum)
    around = np.zeros(min(MOST_STEP, len(shingles)) - 1, np.uint64)
    chosen = shingles == _windows(np.concatenate([around, least, around]), len(around) + 1, np.maximum)
    chosen[1:] &= shingles[1:] != shingles[:-1]
    return np.flatnonzero(chosen[:room])


IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def paragraphs(text: bytes | None, bands: int) -> tuple[np.ndarray, ...]:
    """Hash, first character and length of each paragraph of a text; with bands also size, sketch and MinHash values.

    A paragraph is a line of the text, however long, or a window of ``WINDOW_WORDS`` words
    inside it, which finds what longer lines share. It needs words for one shingle.
    ``size`` is the number of distinct shingles. In the sketch each of them flips one of 64 bits, so
    two paragraphs differ in no more bits than in shingles.
    """
    words = (text or b"").translate(LOWER).split()
    if len(words) < SHINGLE_WORDS:
        return ()
    shingles = _runs(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), SHINGLE_WORDS)
    data = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], IS_SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    breaks = np.concatenate([[0], np.searchsorted(edges[::2], np.flatnonzero(data == 10)), [len(words)]])
    is_long = np.diff(breaks) >= SHINGLE_WORDS
    windows = window_starts(shingles)
    begin = np.concatenate([breaks[:-1][is_long], windows])
    end = np.concatenate([breaks[1:][is_long], windows + WINDOW_WORDS])
    if not len(begin):
        return ()
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    first, last = at[edges[2 * begin]], at[edges[2 * end - 1]]

    # The shingles of all paragraphs in a row; those of each begin at its offset.
    count = end - begin - SHINGLE_WORDS + 1
    offset = np.cumsum(count) - count
    place = np.arange(count.sum()) - np.repeat(offset, count)
    source = np.repeat(begin, count) + place
    own = shingles[source]
    order = _mixed(np.arange(1, count.max() + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.add.reduceat(own * order[place], offset)
    if not bands:
        return whole.view(np.int64), first, last - first
    flips, is_new = np.uint64(1) << (own & np.uint64(63)), np.ones(len(own), bool)
    ordered = np.sort(shingles)
    if (ordered[1:] == ordered[:-1]).any():
        paragraph = np.repeat(np.arange(len(begin)), count)
        order = np.lexsort((own, paragraph))
        is_new[order[1:]] = (own[order[1:]] != own[order[:-1]]) | (paragraph[1:] != paragraph[:-1])
        flips[~is_new] = 0
    least = (np.minimum.reduceat(_mixed(shingles, k + 1)[source], offset) for k in range(bands))
    return (whole.view(np.int64), first, last - first, np.add.reduceat(is_new.astype(np.int64), offset),
            np.bitwise_xor.reduceat(flips, offset).view(np.int64), *(k.view(np.int64) for k in least))


def hashed_paragraphs(docs: DataFrame, bands: int) -> DataFrame:
    """One row for each paragraph: its hash ``whole`` and place; with bands also ``size``, ``sketch`` and a MinHash value each."""
    names = ["whole", "doc_id", "start", "length", *(["size", "sketch"] if bands else []), *(f"k{i}" for i in range(bands))]
    types = [pa.int32() if name in ("start", "length", "size") else pa.int64() for name in names]

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            if own := paragraphs(text, bands):
                found.append((own[0], np.full(len(own[0]), doc), *own[1:]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
        return pa.record_batch([pa.array(c, t, safe=False) for c, t in zip(columns, types)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return in_small_batches(texts).mapInArrow(
        per_batch(step), PLACE + ", size int, sketch long" * bool(bands) + "".join(f", k{i} long" for i in range(bands)))


def neighbour_pairs(key: np.ndarray, sketch: np.ndarray, spare: np.ndarray, rows: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with the same key whose sketches differ in no more bits than the rows' ``spare`` together.

    Keys are sorted. Each of the given ``rows`` is compared with all later ones of its key.
    """
    first = np.arange(len(key))[rows]
    later = np.searchsorted(key, key[rows], "right") - first - 1
    a = np.repeat(first, later)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)
    alike = np.bitwise_count(sketch.view(np.uint64)[a] ^ sketch.view(np.uint64)[b]) <= spare[a] + spare[b]
    return a[alike], b[alike]


def row_blocks(key: np.ndarray, pairs: int) -> Iterator[slice]:
    """Cut rows with sorted keys into blocks that bring about so many pairs each."""
    done = np.cumsum(np.searchsorted(key, key, "right") - np.arange(len(key)))
    start = 0
    while start < len(key):
        stop = max(start + 1, int(np.searchsorted(done, (done[start - 1] if start else 0) + pairs, "right")))
        yield slice(start, stop)
        start = stop


def exact_comparison(texts: list[bytes], similarity: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells for pairs of the texts' numbers whether their sets of five-word shingles are as similar as that."""
    def shingles(text: bytes) -> set[int]:
        words = text.translate(LOWER).split()
        hashed = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        return set(_runs(hashed, SHINGLE_WORDS).tolist()) if len(words) >= SHINGLE_WORDS else set()

    sets = [shingles(text) for text in texts]
    size = np.fromiter(map(len, sets), np.int64, len(sets))

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = np.fromiter((len(sets[i] & sets[j]) for i, j in zip(a.tolist(), b.tolist())), np.int64, len(a))
        return common / np.maximum(1, size[a] + size[b] - common) >= similarity
    return alike


def linked(label: np.ndarray, a: np.ndarray, b: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component labels of rows (their first rows) after linking those pairs (a, b) that are alike.

    Pairs of rows that others link already need no comparison. So each row is compared with one other first,
    then with twice as many each time, until every pair is compared or within a component.
    """
    order = np.argsort(b, kind="stable")
    a, b, width = a[order], b[order], 1
    while True:
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return label
        now = np.arange(len(b)) - np.searchsorted(b, b) < width
        same = alike(a[now], b[now])
        label = smallest_reachable(len(label), label[a[now][same]], label[b[now][same]])[label]
        a, b, width = a[~now], b[~now], 2 * width


def meeting_places(rows: DataFrame, most: int) -> DataFrame:
    """Deal rows with a ``key`` to places (``tile``) so that every two rows of a key meet in one.

    The rows of a key meet in one place if there are at most ``most``, and not too long. Otherwise they are cut into parts
    by hash, and there is a place for each part and each two parts. ``side`` tells the two parts
    apart, and is 0 where all rows are to be compared.
    """
    parts = F.least(F.count("*"), F.ceil(F.greatest(F.count("*") / most, F.sum("size") / PART_SHINGLES))).cast("int")
    frequent = stored(rows.groupBy(F.col("key").alias("frequent")).agg(parts.alias("parts")).where("parts > 1"), "frequent")
    own = F.pmod(F.xxhash64("whole"), F.col("parts")).cast("int")
    places = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.xxhash64("key", F.least(own, other), F.greatest(own, other)).alias("tile"), F.signum(other - own).cast("int").alias("side")))
    alone = F.array(F.struct(F.col("key").alias("tile"), F.lit(0).alias("side")))
    return (rows.join(F.broadcast(frequent), F.col("key") == F.col("frequent"), "left")
            .select(*rows.columns, F.inline(F.when(F.col("parts").isNull(), alone).otherwise(places))))


def merged_paragraphs(hashed: DataFrame) -> DataFrame:
    """One row for equal paragraphs, with the first and the ``last`` document that holds them."""
    same = [c for c in hashed.columns if c not in ("whole", "doc_id", "start", "length")]
    return hashed.groupBy("whole").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), *[F.min(c).alias(c) for c in same])


def colliding_paragraphs(distinct: DataFrame, bands: int, similarity: float, most: int = PART_ROWS) -> DataFrame:
    """Pairs ``whole``, ``other_whole`` that connect all paragraphs which share a band value and are alike.

    All that share a band value are compared, however many. A group of near copies brings one pair for each but its
    first, not one for every two of them. With a column ``body``, the paragraphs' texts are compared exactly;
    without, those are linked whose sizes and sketches do not rule out the similarity.
    Equal paragraphs are merged before, so a passage that very many documents hold is
    one row. Pairs that the same document holds first are left out: they overlap or repeat
    there, and copies elsewhere are found without them.
    """
    exact = ["body"] if "body" in distinct.columns else []

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "tile"):
            tile, side, size, sketch, whole, doc = (
                run.column(c).to_numpy() for c in ("tile", "side", "size", "sketch", "whole", "doc_id"))
            alike = exact_comparison(run.column("body").to_pylist(), similarity) if exact else lambda a, b: np.ones(len(a), bool)
            # Of two sets this similar, so large a part of their sizes' sum lies in one set only.
            spare = size * (1 - similarity) / (1 + similarity) + 1e-9
            label = np.arange(len(tile))
            for rows in row_blocks(tile, COMPARED_PAIRS):
                a, b = neighbour_pairs(tile, sketch, spare, rows)
                near = ((doc[a] != doc[b]) & ((side[a] != side[b]) | (side[a] == 0))
                        & (np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b]) - 1e-9))
                label = linked(label, a[near], b[near], alike)
            later = np.flatnonzero(label != np.arange(len(label)))
            first, second = whole[label[later]], whole[later]
            yield pa.record_batch([pa.array(np.minimum(first, second)), pa.array(np.maximum(first, second))],
                                  ["whole", "other_whole"])

    keys = F.explode(F.array(*(f"k{i}" for i in range(bands)))).alias("key")
    banded = distinct.select("whole", "doc_id", "size", "sketch", *exact, keys)
    return (meeting_places(banded, most).drop("key").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(pair, "whole long, other_whole long"))


def shared_passages(docs: DataFrame, similarity: float = LEAST_JACCARD, recall: float = TARGET_RECALL) -> DataFrame:
    """Paragraphs that several documents share, one row for each place.

    Paragraphs are the texts' lines of five words or more, and windows of 26 words whose starts depend on
    the text alone, which find a shared passage in the middle of different lines. Those that collide in a
    MinHash band and have the given Jaccard similarity are linked, and links form
    components. Returns ``doc_id``, ``start`` (characters before it), ``length``,
    ``first_doc_id`` and ``first_start`` (the component's first place) and
    ``removed``: all places but the first, and those that overlap it, can go.

    Texts of fewer than five words and null texts have no paragraphs. Repeats within
    one document alone are not reported, nor are rows that repeat an id or have none.
    """
    text = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    bands = bands_needed(similarity, recall)
    distinct = stored(merged_paragraphs(hashed_paragraphs(text, bands)), "paragraphs")
    near = stored(colliding_paragraphs(distinct, bands, similarity)
                  .select(F.explode(F.array("whole", "other_whole")).alias("whole")).distinct(), "near")
    met = near.union(distinct.where("doc_id <> last").select("whole")).distinct()
    # Stored before rows are made distinct: so Spark can split the join where very many documents hold a passage.
    held = stored(hashed_paragraphs(text, 0).join(beside_text(met), "whole", "left_semi"), "held")
    places = stored(held.distinct(), "places")
    asked = (places.join(beside_text(near), "whole", "left_semi")
             .groupBy("whole").agg(F.min(F.struct("doc_id", "start", "length")).alias("place")).select("whole", "place.*"))
    body = F.substring("text", F.col("start") + 1, F.col("length")).cast("binary")
    bodies = text.join(beside_text(asked), "doc_id").select("whole", body.alias("body")).dropDuplicates(["whole"])
    compared = stored(distinct.join(beside_text(stored(bodies, "bodies")), "whole"), "compared")
    links = colliding_paragraphs(compared, bands, similarity).select(F.col("whole").alias("a"), F.col("other_whole").alias("b"))
    named = places.join(connected_components(links), F.col("whole") == F.col("node"), "left").withColumn(
        "part", F.coalesce("component", "whole")).select("part", "doc_id", "start", "length")
    firsts = (named.groupBy("part").agg(F.min(F.struct("doc_id", "start", "length")).alias("first"), F.max("doc_id").alias("last"))
              .where("first.doc_id <> last")
              .select("part", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"),
                      (F.col("first.start") + F.col("first.length")).alias("first_end")))
    return named.join(firsts, "part").select(
        "doc_id", "start", "length", "first_doc_id", "first_start",
        ((F.col("doc_id") != F.col("first_doc_id")) | (F.col("start") >= F.col("first_end"))).alias("removed"))


def shared_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several of the ``documents`` share."""
    return shared_passages(table(spark, folder, "documents"))
