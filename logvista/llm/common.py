"""Helpers that the corpus operators share.

Intermediate tables go to the shared folder named by ``spark.checkpoint.dir``:
they cut the lineage, and a lost executor costs only a repeated read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from logvista.session import new_run_dir

#: A word: a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Lowers the case of ASCII letters in UTF-8 text.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Whether Spark deletes a query's shuffle files at its end.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Bytes of texts that go to a Python worker at once (a longer text goes alone).
BATCH_BYTES = 4 << 20


def table(spark, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _write(df: DataFrame, write: Callable[[DataFrameWriter], None]) -> None:
    """Write a table and have Spark delete the shuffle files of its query at once."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        write(df.write)
    finally:
        conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder once and read it from there.

    Spark deletes the shuffle files of the query as soon as the table is written, so a job of many
    steps needs disk for one step's shuffles at a time.
    """
    path = new_run_dir(df.sparkSession, name)
    _write(df, lambda writer: writer.parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(parts: list[DataFrame], name: str) -> Iterator[DataFrame]:
    """Store the parts of a table one after the other, and delete them at the end of the block."""
    spark = parts[0].sparkSession
    path = new_run_dir(spark, name)
    try:
        for part in parts:
            _write(part, lambda writer: writer.mode("append").parquet(path))
        yield spark.read.schema(parts[0].schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def stored_by_key(parts: list[DataFrame], key: str, name: str) -> DataFrame:
    """Store the parts of a table one after the other, in buckets by a key.

    Joins by that key read the buckets as they are, so a table that meets several others is shuffled once.
    """
    spark = parts[0].sparkSession
    path = new_run_dir(spark, name)
    entry = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        for part in parts:
            _write(part.repartition(buckets, key), lambda writer: writer.mode("append").format("parquet")
                   .option("path", path).bucketBy(buckets, key).saveAsTable(entry))
        return spark.table(entry)
    finally:
        # The files stay; only the catalog forgets them.
        spark.sql(f"DROP TABLE IF EXISTS {entry}")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Have Spark send rows to Python workers in batches of a few megabytes.

    By default a batch holds ten thousand rows. With whole texts in them that is a lot of memory, taken
    twice: in the executor and in the worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def beside_text(rows: DataFrame) -> DataFrame:
    """Mark the narrow side of a join with texts.

    It grows with the corpus, so it is not broadcast; and as the hashed side it
    saves sorting the texts.
    """
    return rows.hint("shuffle_hash")


def ranked(df: DataFrame, group: list[str], order: list[str], rank: str = "rank") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the given order.

    A window per group would put a whole group into one task. Here the rows are
    range-partitioned and sorted by (group, order), so a group may span many
    partitions; each partition then adds the rows of the group before it. The
    offsets have one row per partition and group in it.
    """
    placed = stored(
        df.repartitionByRange(*[F.col(c) for c in (*group, *order)])
        .sortWithinPartitions(*group, *order)
        .withColumn("__place", F.monotonically_increasing_id()),
        "ranked",
    ).withColumn("__part", F.shiftright("__place", 33))
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("__part", *group)
        .agg(F.min("__place").alias("__first"), F.count("*").alias("__rows"))
        .withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
        .select(F.col("__part").alias("__p"), *[F.col(c).alias(f"__g{i}") for i, c in enumerate(group)],
                "__first", "__before")
    )
    same = F.col("__part") == F.col("__p")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"__g{i}"))
    return placed.join(offsets, same).select(
        *df.columns, (F.col("__before") + F.col("__place") - F.col("__first")).alias(rank))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as pairs of longs (``a``, ``b``).

    Returns ``node`` and ``component`` (the smallest node reachable) for every
    node that is not itself the smallest of its component. Alternates the
    large-star and small-star steps, which need a number of rounds that grows
    with the logarithm of the graph, until the links stop changing.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = (both.join(least, both.a == least.u).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lower = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        small = (large.join(lower, large.a == lower.u).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lower.select("u", "m")).distinct())
        links = stored(small, "links")


def smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component label (its smallest node) of nodes 0..count-1 linked by the pairs (a, b)."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def key_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches so that no key is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[0].column(key)[0].as_py() == keys[-1]:
            held.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        yield pa.Table.from_batches([*held, batch.slice(0, cut)], batch.schema)
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def per_batch(step: Callable[[pa.RecordBatch], pa.RecordBatch], rows: int = 500
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply a step to slices of few rows, so that long texts need little memory at once.

    Between batches, memory that Arrow has kept goes back to the system: workers live on, and other
    stages share the machine with them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield step(batch.slice(start, rows))
            pa.default_memory_pool().release_unused()
    return run
