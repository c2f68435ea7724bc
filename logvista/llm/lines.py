"""Remove runs of lines that repeat anywhere in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvista.llm.common import beside_text, stored, table

#: Lines that decide about a boundary: the one before it and those above.
WINDOW_LINES = 3
#: A boundary follows one line in so many, on average. Repeated runs are short (two or three lines, mostly), and
#: a run is found only where two neighbouring pieces lie inside it, so every line ends a piece unless asked otherwise.
MEAN_LINES = 1


def _turned(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def with_chunks(docs: DataFrame, mean_lines: int = MEAN_LINES) -> DataFrame:
    """Cut each text into pieces whose ends depend on the lines around them alone, and join neighbours.

    A rolling hash (cyclic polynomial) runs over the hashes of the last three
    lines; where it is divisible by ``mean_lines``, a piece ends. Lines put in or taken out
    elsewhere shift no boundary, so a shared passage gives the same pieces in
    every document. Blank lines belong to the piece before them. Adds ``chunks`` (``first``, ``last``, ``key``): every
    two neighbouring pieces, and pieces of several lines.
    """
    rolling = lambda h, i: _turned(h, 0)
    for back in range(1, WINDOW_LINES):
        rolling = (lambda inner, back: lambda h, i: inner(h, i).bitwiseXOR(
            _turned(F.coalesce(F.get("hashes", i - back), F.lit(0)), back)))(rolling, back)
    meets = (lambda h, i: F.pmod(rolling(h, i), F.lit(mean_lines)) == 0) if mean_lines > 1 else (lambda h, i: F.lit(True))
    is_last = lambda i: i == F.size("hashes") - 1
    is_end = lambda h, i: (meets(h, i) & (F.trim(F.get("lines", i + 1)) != "")) | is_last(i)
    start = lambda i: F.coalesce(F.get("ends", i - 1) + 1, F.lit(0))
    chunk = lambda first, last: F.struct(first.alias("first"), last.alias("last"))
    pieces = F.filter(F.transform("ends", lambda end, i: chunk(start(i), end)), lambda c: c["last"] > c["first"])
    neighbours = F.transform(F.slice("ends", F.lit(2), F.greatest(F.size("ends") - 1, F.lit(0))), lambda end, i: chunk(start(i), end))
    return (
        docs.withColumn("lines", F.split("text", "\n", -1))
        .withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line)))
        .withColumn("ends", F.filter(F.transform("hashes", lambda h, i: F.when(is_end(h, i), i)), lambda i: i.isNotNull()))
        .withColumn("chunks", F.transform(F.concat(pieces, neighbours), lambda c: F.struct(
            c["first"].alias("first"), c["last"].alias("last"),
            F.xxhash64(F.slice("hashes", c["first"] + 1, c["last"] - c["first"] + 1)).alias("key"))))
        .drop("lines", "hashes", "ends")
    )


def repeated_chunks(docs: DataFrame, mean_lines: int = MEAN_LINES) -> DataFrame:
    """Places of all chunks that repeat an earlier one: ``doc_id``, ``version``, ``first``, ``last``.

    Hashes find the candidates, before any text is moved; the chunks' bytes decide. The first copy, by
    ``doc_id`` and line, is not listed. ``version`` tells apart rows that repeat an
    id with another text.
    """
    text = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    # The outer form: for the inner one Spark would repeat the whole expression in a filter on its size.
    chunks = with_chunks(text, mean_lines).select("doc_id", "version", F.inline_outer("chunks")).where("key is not null")
    often = chunks.groupBy("key").count().where("count > 1").select("key")
    candidates = (chunks.join(beside_text(often), "key", "left_semi").groupBy("doc_id", "version")
                  .agg(F.collect_set(F.struct("first", "last")).alias("places"))
                  .select(F.col("doc_id").alias("__id"), F.col("version").alias("__version"), "places"))
    body = F.array_join(F.slice("lines", F.col("place.first") + 1, F.col("place.last") - F.col("place.first") + 1), "\n")
    same_key = stored(
        text.join(beside_text(candidates), F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("version") == F.col("__version")))
        .select("doc_id", "version", F.split("text", "\n", -1).alias("lines"), F.explode("places").alias("place"))
        .select("doc_id", "version", "place.first", "place.last", body.alias("body")), "chunks")
    place = F.struct("doc_id", "version", "first", "last")
    earliest = same_key.groupBy("body").agg(F.min(place).alias("place")).select("place.*")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in earliest.columns]
    return same_key.drop("body").alias("a").join(earliest.alias("b"), same, "left_anti")


def drop_repeated_lines(docs: DataFrame, mean_lines: int = MEAN_LINES) -> DataFrame:
    """``docs`` with repeated multi-line chunks taken out of ``text``; all columns stay.

    The first copy of each chunk stays where it is. Adds ``removed_lines``. A
    document that repeats others altogether keeps its row with an empty text; null
    and empty texts stay as they are. Single repeated lines are left alone.
    """
    removed = repeated_chunks(docs, mean_lines).distinct().groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version")).agg(
        F.collect_list(F.struct("first", "last")).alias("__places"))
    others = [c for c in docs.columns if c not in ("text", "removed_lines")]
    rows = docs.select(F.struct(F.lit(0).alias("__none"), *others).alias("__row"), F.col("doc_id").alias("__doc"), F.col("text").alias("__text"))
    joined = rows.join(beside_text(removed), F.col("__doc").eqNullSafe(F.col("__id")) & (F.xxhash64("__text") == F.col("__version")), "left")
    # Chunks overlap: each line of each chunk is listed, and the lines that aren't stay.
    gone = F.array_distinct(F.flatten(F.transform("__places", lambda c: F.sequence(c["first"], c["last"]))))
    lines = F.split("__text", "\n", -1)
    kept = joined.withColumn("__gone", F.when(F.col("__places").isNotNull(), gone)).withColumn("__kept", F.when(
        F.col("__gone").isNotNull(),
        F.transform(F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__gone")), lambda i: F.get(lines, i))))
    left = F.array_join("__kept", "\n")
    text = F.when(F.col("__gone").isNull(), F.col("__text")).when(F.trim(F.translate(left, "\n", "")) == "", "").otherwise(left)
    return kept.select(*[text.alias("text") if c == "text" else F.col("__row")[c].alias(c) for c in docs.columns if c != "removed_lines"],
                       F.coalesce(F.size("__gone"), F.lit(0)).alias("removed_lines"))


def drop_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the runs of lines that an earlier document or line holds."""
    return drop_repeated_lines(table(spark, folder, "documents"))
