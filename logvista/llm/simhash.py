"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logvista.llm.common import (LOWER, beside_text, connected_components, in_small_batches, key_runs, per_batch,
                                 smallest_reachable, stored, table)

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
#: Population counts are taken of this many parts of a fingerprint.
PARTS = 4
PART_BITS = 64 // PARTS
#: A task compares at most about so many fingerprints of a tile with as many others.
TILE_ROWS = 1 << 16


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words joined by spaces; of all words if there are fewer."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    shingles = [joined[a:b - 1] for a, b in zip(starts, ends[width - 1:] or ends[-1:])]
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))


def fingerprint(hashes: np.ndarray) -> int:
    """The 64 bits that are set in more than half of the hashes, as a signed number."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; 0 for a text without words."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(shingle_hashes(t, width)) for t in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return in_small_batches(texts).mapInArrow(per_batch(step), "doc_id long, fingerprint long")


#: Keeps the five-bit digits of a tile number from going below zero.
MOST_STEP = 7


def _tile(value: Column) -> Column:
    """Population counts of the parts of a fingerprint, five bits each."""
    counts = [F.bit_count(F.shiftrightunsigned(value, i * PART_BITS).bitwiseAND(F.lit((1 << PART_BITS) - 1)))
              for i in range(PARTS)]
    return sum(((c.cast("int") + MOST_STEP) * (1 << 5 * i) for i, c in enumerate(counts)), F.lit(0))


def _steps(radius: int) -> list[int]:
    """Tile numbers' differences, none negative, of tiles whose counts differ by ``radius`` at most in all."""
    sums = [sum(d << 5 * i for i, d in enumerate(step)) for step in product(range(-radius, radius + 1), repeat=PARTS)
            if sum(map(abs, step)) <= radius]
    return sorted(s for s in sums if s >= 0)


def _links_in_tile(home: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within ``radius`` bits; a tree for each component, not every pair."""
    a, b, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    rows = max(1, (1 << 20) // len(values))
    at = np.flatnonzero(home)
    for start in range(0, len(at), rows):
        block = at[start:start + rows]
        i, j = np.nonzero(np.bitwise_count(values[block, None] ^ values[None, :]) <= radius)
        i = block[i]
        a.append(i[i != j])
        b.append(j[i != j])
        held += len(a[-1])
        if held > 1 << 20:
            label = smallest_reachable(len(values), np.concatenate(a), np.concatenate(b))
            a, b, held = [np.flatnonzero(label != np.arange(len(values)))], [label[label != np.arange(len(values))]], 0
    label = smallest_reachable(len(values), np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def _full_tiles(values: DataFrame, steps: Column, rows: int) -> DataFrame:
    """Tiles in which more than ``rows`` fingerprints meet, and into how many parts each side is cut.

    ``residents`` counts the parts of the tile's own fingerprints, ``guests`` those of all that it meets.
    There are fewer than 2**17 tiles, whatever the corpus.
    """
    sizes = values.groupBy("own").agg(F.count("*").alias("n"))
    met = sizes.select("own", "n", F.explode(steps).alias("step")).withColumn("full", F.col("own") + F.col("step"))
    parts = lambda n: F.ceil(n / rows).cast("int")
    return (met.groupBy("full").agg(F.sum("n").alias("all"), F.coalesce(F.sum(F.when(F.col("step") == 0, F.col("n"))), F.lit(0)).alias("home"))
            .where((F.col("all") > rows) & (F.col("home") > 0))
            .select("full", parts(F.col("home")).alias("residents"), parts(F.col("all")).alias("guests")))


def fingerprint_links(prints: DataFrame, radius: int = MOST_BITS, rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints at ``radius`` bits or fewer (at most 7).

    Fingerprints form tiles by the population counts of their four parts. If two
    differ in ``radius`` bits, these counts differ by ``radius`` in all at most, so
    a tile meets only the tiles that near, and all others are skipped. Within
    a pair of tiles every fingerprint is compared with every other. Where more than
    ``rows`` meet in a tile, both sides are cut into parts by hash, and each pair of parts is
    compared on its own.
    """
    if not 0 <= radius <= MOST_STEP:
        raise ValueError(f"radius must lie between 0 and {MOST_STEP}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "tile"):
            tile, at_home, value = (run.column(c).to_numpy() for c in ("tile", "at_home", "value"))
            ends = np.append(np.flatnonzero(np.diff(tile)) + 1, len(tile))
            found, start = [], 0
            for end in ends:
                home = at_home[start:end]
                if end - start > 1 and home.any():
                    found.append(_links_in_tile(home, value[start:end], radius))
                start = end
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])

    steps = F.array(*[F.lit(s) for s in _steps(radius)])
    values = prints.select("fingerprint").distinct().select(F.col("fingerprint").alias("value"), _tile(F.col("fingerprint")).alias("own"))
    part = lambda count: F.pmod(F.xxhash64("value"), F.col(count)).cast("int")
    place = lambda at_home, resident, guest: F.struct(
        F.lit(at_home).alias("at_home"), (resident * F.col("guests") + guest).alias("part"))
    as_guest = F.transform(F.sequence(F.lit(0), F.col("residents") - 1), lambda i: place(False, i, part("guests")))
    as_resident = F.transform(F.sequence(F.lit(0), F.col("guests") - 1), lambda i: place(True, part("residents"), i))
    places = (F.when(F.col("full").isNull(), F.array(F.struct((F.col("step") == 0).alias("at_home"), F.lit(0).alias("part"))))
              .when(F.col("step") == 0, F.concat(as_guest, as_resident)).otherwise(as_guest))
    return (
        values.select("value", "own", F.explode(steps).alias("step")).withColumn("met", F.col("own") + F.col("step"))
        .join(F.broadcast(_full_tiles(values, steps, rows)), F.col("met") == F.col("full"), "left")
        .select("value", "met", F.inline(places))
        .select(F.shiftleft(F.col("met").cast("long"), 32).bitwiseOR(F.col("part")).alias("tile"), "at_home", "value")
        .repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(compare, "a long, b long")
    )


def simhash_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    A component holds all documents that links between fingerprints reach; its id
    is their smallest ``doc_id``. Null and empty texts have fingerprint 0 and link
    like any other. Equal fingerprints are compared once, so copies cost nothing
    more. Rows that repeat an id are kept. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    part_of = connected_components(fingerprint_links(prints, radius))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = stored(least.join(part_of, least.fingerprint == part_of.node, "left")
                    .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")), "roots")
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    names = rooted.join(ids, "root").select(F.col("fingerprint").alias("value"), "component_id")
    return prints.join(names, prints.fingerprint == names.value).select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MOST_BITS) -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest id stays.

    Documents without an id stay, and so do all rows that repeat the id that stays.
    """
    gone = (simhash_groups(docs, width, radius).groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
            .where("not first").select("doc_id"))
    return docs.join(beside_text(gone), "doc_id", "left_anti")


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, at most three differing bits."""
    return simhash_groups(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
