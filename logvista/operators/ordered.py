"""Running values over a whole table in order, without gathering it in one task.

A window without partition keys would sort all rows in a single task. Here the
rows are range-partitioned and sorted, each part runs for itself, and one row per
part carries the value on to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvista.session import new_run_dir

PART, PLACE = "_part", "_place"


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """Store the rows sorted by the given columns; ``_part`` and ``_place`` tell where each one stands."""
    path = new_run_dir(df.sparkSession, "ordered")
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(PLACE, F.monotonically_increasing_id())
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path).withColumn(PART, F.shiftright(PLACE, 33))


def running_before(rows: DataFrame, value: Column, name: str, over: Callable = F.max,
                   join: Callable = F.greatest) -> DataFrame:
    """Add an aggregate of ``value`` over all rows that come earlier (null for the first).

    ``rows`` come from :func:`in_order`. ``over`` aggregates and ``join`` combines two such
    results, ignoring nulls.
    """
    earlier = Window.unboundedPreceding, -1
    inside = Window.partitionBy(PART).orderBy(PLACE).rowsBetween(*earlier)
    parts = rows.groupBy(PART).agg(over(value).alias("_own"))
    # As many rows as the table has parts.
    carried = parts.select(PART, over("_own").over(Window.orderBy(PART).rowsBetween(*earlier)).alias("_carried"))
    return (rows.withColumn("_inside", over(value).over(inside)).join(F.broadcast(carried), PART)
            .withColumn(name, join("_inside", "_carried")).drop("_inside", "_carried"))


def sum_ignoring_nulls(left: str, right: str) -> Column:
    return F.coalesce(F.col(left) + F.col(right), left, right)
