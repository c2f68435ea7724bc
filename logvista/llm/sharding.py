"""Deal documents into shards of nearly equal bytes, keeping groups together."""

from __future__ import annotations

from bisect import bisect_left, insort
from heapq import heapify, heapreplace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvista.llm.common import ranked, stored, table

#: Groups of at least this part of all bytes are packed one by one: there are no more than this many.
LARGE_GROUPS = 1 << 14
#: All smaller groups are first gathered into this many parcels by hash.
PARCELS = 1 << 16


class OpenBins:
    """Bins by remaining capacity, in a balanced tree of two levels.

    The leaves are short sorted lists of (remaining, bin); a leaf that grows too
    long is split. Finding, taking and adding a bin touch one leaf.
    """

    def __init__(self, leaf: int = 256):
        self.leaf, self.leaves, self.tops = leaf, [], []

    def add(self, remaining: int, number: int) -> None:
        item = (remaining, number)
        if not self.leaves:
            self.leaves, self.tops = [[item]], [item]
            return
        at = min(bisect_left(self.tops, item), len(self.tops) - 1)
        insort(self.leaves[at], item)
        if len(self.leaves[at]) > self.leaf:
            half = self.leaf // 2
            self.leaves[at:at + 1] = [self.leaves[at][:half], self.leaves[at][half:]]
            self.tops[at:at + 1] = [self.leaves[at][-1], self.leaves[at + 1][-1]]
        else:
            self.tops[at] = self.leaves[at][-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity that holds ``size``."""
        at = bisect_left(self.tops, (size, -1))
        if at == len(self.tops):
            return None
        leaf = self.leaves[at]
        item = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.tops[at] = leaf[-1]
        else:
            del self.leaves[at], self.tops[at]
        return item


def best_fit_decreasing(sizes: np.ndarray, capacity: int, most_bins: int | None = None) -> np.ndarray | None:
    """Bin of each item, opening bins of ``capacity`` only when no open one has room.

    Items must come in decreasing order of size; one larger than the capacity
    gets a bin of its own. Returns None once more than ``most_bins`` are needed.
    """
    bins, opened, places = OpenBins(), 0, np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        found = bins.take_tightest(size)
        if found is None:
            if opened == most_bins:
                return None
            found, opened = (max(capacity, size), opened), opened + 1
        places[i] = found[1]
        bins.add(found[0] - size, found[1])
    return places


def emptiest_first(sizes: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each item if every one, in the given order, enters the bin that holds least."""
    held = [(0, i) for i in range(bins)]
    heapify(held)
    places = np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        filled, places[i] = held[0]
        heapreplace(held, (filled + size, int(places[i])))
    return places


def smallest_equal_bins(sizes: np.ndarray, bins: int) -> np.ndarray:
    """Bins of the least capacity for which best-fit decreasing needs no more than ``bins``.

    Items must come in decreasing order of size. Where they are too coarse for
    full bins, filling the emptiest bin first can leave the bins more equal; then
    that is the result.
    """
    low = max(int(sizes[0]), -(-int(sizes.sum()) // bins))
    step, best = max(1, low >> 14), None
    high = low
    while (best := best_fit_decreasing(sizes, high, bins)) is None:
        low, high, step = high + 1, high + step, step * 2
    while low < high and high - low > high >> 20:
        middle = (low + high) // 2
        if (found := best_fit_decreasing(sizes, middle, bins)) is None:
            low = middle + 1
        else:
            high, best = middle, found

    def unevenness(places: np.ndarray) -> float:
        return np.var(np.bincount(places, sizes, bins))

    return min(best, emptiest_first(sizes, bins), key=unevenness)


def equal_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item: one above the fair share gets its own, the others share the rest equally.

    Each item set apart lowers the fair share of those that remain, so the share is
    found anew until no item exceeds it.
    """
    order = np.argsort(-sizes, kind="stable")
    fall = sizes[order]
    alone, rest = 0, int(sizes.sum())
    while alone < len(fall) and fall[alone] * (shards - alone) > rest:
        rest -= int(fall[alone])
        alone += 1
    places = np.empty(len(sizes), np.int64)
    places[order[:alone]] = np.arange(alone)
    if alone < len(fall):
        places[order[alone:]] = alone + smallest_equal_bins(fall[alone:], shards - alone)
    return places


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give each document a shard so that shards hold nearly equal bytes.

    ``docs`` has ``doc_id``, ``size`` (bytes) and ``group_key`` (long); documents
    that share a group key stay together. A group larger than a fair share fills a
    shard alone. The others enter the remaining shards by best-fit decreasing, with
    the smallest capacity that needs no more than these.
    However many groups there are, one list of bounded length is packed: large
    groups (at most 16,384 can be that large) one by one, all others gathered
    into 65,536 parcels by hash. Adds ``shard`` and ``slot`` (position in the shard, from 0, by id).
    """
    spark = docs.sparkSession
    docs = stored(docs.select("doc_id", "size", "group_key", *[c for c in docs.columns if c not in
                                                               ("doc_id", "size", "group_key", "shard", "slot")]), "sizes")
    groups = docs.groupBy("group_key").agg(F.sum("size").alias("bytes"))
    total = docs.agg(F.sum("size")).first()[0] or 0
    large = F.col("bytes") >= max(1, -(-total // LARGE_GROUPS))
    items = (groups.select(large.alias("large"), F.when(large, F.col("group_key"))
                           .otherwise(F.pmod("group_key", F.lit(PARCELS))).alias("item"), "bytes")
             .groupBy("large", "item").agg(F.sum("bytes").alias("bytes")).orderBy("large", "item").toPandas())
    items["shard"] = equal_shards(items["bytes"].to_numpy(np.int64), shards).astype(np.int32)
    shard_of = spark.createDataFrame(items[["large", "item", "shard"]], "large boolean, item long, shard int")
    alone = F.broadcast(shard_of.where("large").select(F.col("item").alias("group_key"), F.col("shard").alias("own")))
    parcels = F.broadcast(shard_of.where("not large").select(F.col("item").alias("parcel"), F.col("shard").alias("common")))
    placed = (docs.join(alone, "group_key", "left")
              .join(parcels, F.pmod("group_key", F.lit(PARCELS)) == F.col("parcel"), "left")
              .select(*docs.columns, F.coalesce("own", "common").alias("shard")))
    return ranked(placed, ["shard"], ["doc_id"], "slot")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` in 16 shards of nearly equal bytes; equal texts share a shard.

    A null text has no bytes and counts as equal to an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group_key"))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
