"""Equi-joins against dimension tables that never multiply the fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvista.operators import aggregates


def left_any_join(df: DataFrame, dim: DataFrame, key: str, order_by: str,
                  columns: list[str], defaults: dict | None = None) -> DataFrame:
    """Left join keeping at most one dimension row per key, so rows never multiply.

    The dimension row with the smallest ``order_by`` wins (the first loaded).
    Fact rows without a match get ``defaults[column]`` (or NULL). The
    dimension is reduced to one row per key with a partial aggregation, so
    repeated keys never gather in one task.
    """
    one = aggregates.first_per_key(dim.select(key, order_by, *columns), [key], order_by).drop(order_by)
    renamed = one.select(F.col(key).alias("_dim_key"), *[F.col(c).alias(f"_dim_{c}") for c in columns],
                         F.lit(True).alias("_dim_hit"))
    joined = df.join(renamed, df[key] == renamed["_dim_key"], "left")
    defaults = defaults or {}
    out = [F.col(c) for c in df.columns]
    for c in columns:
        value = F.col(f"_dim_{c}")
        if c in defaults:
            value = F.when(F.col("_dim_hit"), value).otherwise(F.lit(defaults[c]))
        out.append(value.alias(c))
    return joined.select(*out)


def join_localized_names(df: DataFrame, locations: DataFrame, key: str, locale: str,
                         columns: list[str]) -> DataFrame:
    """Left join to the location rows of one locale; unmatched rows keep NULL names.

    The locale test is applied to the dimension before the join, so the
    filter reaches the location scan and the join stays an equi-join.
    """
    names = (locations.where(F.col("locale_code") == F.lit(locale))
             .select(F.col("geoname_id").alias("_loc_key"), *columns))
    return df.join(names, df[key] == names["_loc_key"], "left").drop("_loc_key")
