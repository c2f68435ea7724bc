"""Mix text sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvista.llm.common import WORD_PATTERN, ranked, stored, table

#: Expected copies are counted in units of 2**-24, so that prefix sums are exact.
UNIT_BITS = 24
#: Weights given in turn to the sources in code-point order.
WEIGHT_CYCLE = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE,
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources take
    the weights in turn, in code-point order with null last, and share ``share``
    times all words by weight. No target exceeds ``most`` times its source; the
    excess goes to the others by weight. A source is full when the level (words
    per unit of weight) that it and the sources of higher limits would share
    exceeds its own limit; the first one that isn't full sets the level of all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    upwards = Window.orderBy("limit", F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = upwards.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("limit", F.col("most") / F.col("weight"))
        .withColumn("left_words", F.sum("source_size").over(everything) * F.lit(float(share))
                    - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left_words") / F.col("left_weight"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everything))
        .select("source", "source_size",
                F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")).alias("target"))
    )


def mix_sources(docs: DataFrame, size: Column | None = None, weights: tuple[int, ...] = WEIGHT_CYCLE,
                share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is a document's length, by
    default the number of words of ``text``. Each document of a source is expected target / source_size times.
    These expectations are summed in order of size, one random offset per source
    is added, and a document is taken once per whole number that the sum crosses
    at it. Going by size spreads the sample evenly over short and long documents,
    so the words taken stay near the target.

    Returns all input columns in a struct ``row``, and ``size``, ``source_size``,
    ``target`` and ``copies``. Documents without words count 0 words and are
    taken like the others of their source; a source without any words is not
    taken. Rows that repeat an id are sampled one by one. An empty table gives
    an empty result.
    """
    size = word_count(F.col("text")) if size is None else size.cast("long")
    rows = docs.select(F.struct("*").alias("row"), "source", "doc_id", size.alias("size"))
    placed = ranked(rows, ["source"], ["size", "doc_id"])
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "name")
    unit = F.lit(1 << UNIT_BITS)
    rate = F.coalesce(F.round(F.try_divide("target", "source_size") * unit), F.lit(0)).cast("long")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), unit)
    crossed = lambda rank: F.shiftright(rank * F.col("rate") + F.col("offset"), UNIT_BITS)
    return (
        placed.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumns({"rate": rate, "offset": offset})
        .select("row", "size", "source_size", "target",
                (crossed(F.col("rank") + 1) - crossed(F.col("rank"))).alias("copies"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    return (mix_sources(docs, **options).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("row.*"))


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document of ``documents``."""
    sizes = stored(table(spark, folder, "documents")
                   .select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix_sources(sizes, F.col("size")).select(
        "row.doc_id", "row.source", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")
