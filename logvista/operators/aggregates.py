"""Grouped aggregates. All of them combine partially before the shuffle, so a
hot key (one client sending a large share of the traffic) is reduced on the
map side and never gathers its raw rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_sorted(col: str) -> Column:
    """Distinct values of a column in the group, sorted ascending by code point."""
    return F.array_sort(F.collect_set(F.col(col)))


def visitor_activity(info: DataFrame, keys: list[str]) -> DataFrame:
    """Countries, last visit, referrers and hits for each visitor group."""
    return info.groupBy(*keys).agg(
        distinct_sorted("cfcountry").alias("cfcountry"),
        F.max("ts").alias("last_seen"),
        distinct_sorted("referrer").alias("referrers"),
        F.count(F.lit(1)).alias("hits"),
    )


def last_seen_and_count(df: DataFrame, keys: list[str], ts_name: str = "last_seen",
                        count_name: str = "cnt") -> DataFrame:
    """Greatest ``ts`` and row count for each group."""
    return df.groupBy(*keys).agg(F.max("ts").alias(ts_name), F.count(F.lit(1)).alias(count_name))


def first_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    Uses ``min_by`` over a struct, which aggregates partially on the map side
    instead of ranking every row of a key inside one window partition.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "copies") -> DataFrame:
    """Keys held by more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def multiset_difference(current: DataFrame, base: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows added to and removed from ``base`` to give ``current``, as multisets.

    One shuffle: both sides are tagged +1 / -1, summed per distinct row (partial
    sums on the map side), and the surplus on each side is repeated back out.
    """
    tagged = (current.select(*cols, F.lit(1).alias("_n"))
              .unionByName(base.select(*cols, F.lit(-1).alias("_n"))))
    net = tagged.groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    added = (net.where(F.col("_n") > 0)
             .select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_r"))
             .select(*cols))
    removed = (net.where(F.col("_n") < 0)
               .select(*cols, F.explode(F.array_repeat(F.lit(1), (-F.col("_n")).cast("int"))).alias("_r"))
               .select(*cols))
    return added, removed
