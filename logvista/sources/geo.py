"""City-level IP geolocation database: blocks and localized locations.

The database arrives as CSV files (a blocks file and one locations file per
locale) or as tables holding one row per CSV line with its ``line_no``. The
loaders turn either into the range, prefix and location tables the lookups
use. These tables grow with the database, not with the volume of logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvista import schemas
from logvista.functions import ip as ipf
from logvista.operators import aggregates

PREFIX_ATTRS = ["geoname_id", "registered_country_geoname_id", "represented_country_geoname_id",
                "is_anonymous_proxy", "is_satellite_provider", "postal_code", "latitude",
                "longitude", "accuracy_radius"]


def _with_load_order(df: DataFrame) -> DataFrame:
    # Within one file, partition index and row position follow file order, so
    # this id orders rows as they were loaded (it is an order, not a line count).
    return df.withColumn("line_no", F.monotonically_increasing_id())


def read_geo_blocks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Blocks CSV (with header) as one row per line, in load order."""
    raw = (spark.read.schema(schemas.GEO_BLOCKS_CSV).option("header", "true")
           .option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    return _with_load_order(raw)


def read_geo_locations_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Localized locations CSV files (with header) as one row per line, in load order.

    The EU flag is read as a small integer: ``1`` in a boolean column would be NULL.
    """
    raw = (spark.read.schema(schemas.GEO_LOCATIONS_CSV).option("header", "true")
           .option("escape", '"').csv(paths))
    text_cols = [f.name for f in schemas.GEO_LOCATIONS_CSV.fields if f.dataType == schemas.S]
    return _with_load_order(raw.fillna("", subset=text_cols))


def _parsed_blocks(blocks: DataFrame) -> DataFrame:
    return ipf.with_cidr_bounds(blocks, "network")


def load_geo_ranges(blocks: DataFrame) -> DataFrame:
    """Inclusive numeric address ranges, one per block whose network parses as a.b.c.d/p.

    Host bits are cleared for the start and set for the end; NULL place id,
    radius and coordinates become 0. Repeated starts are kept (see
    :func:`geo_range_key_check`).
    """
    parsed = _parsed_blocks(blocks).where(F.col("prefix_len").isNotNull())
    zero_l = F.lit(0).cast("bigint")
    zero_f = F.lit(0).cast("float")
    return parsed.select(
        "network", "network_start", "network_end",
        F.coalesce("geoname_id", zero_l).alias("geoname_id"),
        F.coalesce("latitude", zero_f).alias("latitude"),
        F.coalesce("longitude", zero_f).alias("longitude"),
        F.coalesce("accuracy_radius", zero_l).alias("accuracy_radius"),
        "line_no",
    )


def geo_block_rejects(blocks: DataFrame) -> DataFrame:
    """Block rows whose network does not parse as a.b.c.d/p (left out of the loads)."""
    return _parsed_blocks(blocks).where(F.col("prefix_len").isNull()).select(*blocks.columns)


def load_geo_prefixes(blocks: DataFrame) -> DataFrame:
    """Prefix table with all nine typed block attributes for longest-prefix lookups.

    NULL ids and radius become 0, NULL coordinates 0 and a NULL postal code ''.
    No row is merged or dropped for repeating another.
    """
    parsed = _parsed_blocks(blocks).where(F.col("prefix_len").isNotNull())
    zero_l = F.lit(0).cast("bigint")
    zero_f = F.lit(0).cast("float")
    return parsed.select(
        "network", "prefix_len", "network_start", "network_end",
        F.coalesce("geoname_id", zero_l).alias("geoname_id"),
        F.coalesce("registered_country_geoname_id", zero_l).alias("registered_country_geoname_id"),
        F.coalesce("represented_country_geoname_id", zero_l).alias("represented_country_geoname_id"),
        F.col("is_anonymous_proxy").cast("smallint").alias("is_anonymous_proxy"),
        F.col("is_satellite_provider").cast("smallint").alias("is_satellite_provider"),
        F.coalesce("postal_code", F.lit("")).alias("postal_code"),
        F.coalesce("latitude", zero_f).alias("latitude"),
        F.coalesce("longitude", zero_f).alias("longitude"),
        F.coalesce("accuracy_radius", zero_l).alias("accuracy_radius"),
        "line_no",
    )


def geo_range_key_check(ranges: DataFrame) -> DataFrame:
    """Range starts held by more than one row, with the number of such rows."""
    return aggregates.duplicate_keys(ranges, ["network_start"], "copies")


def load_geo_locations(locations: DataFrame) -> DataFrame:
    """One row per (geoname_id, locale_code): the first loaded row (smallest ``line_no``).

    Text is kept exactly; the EU flag is true when the given value is 1.
    """
    first = aggregates.first_per_key(locations, ["geoname_id", "locale_code"], "line_no")
    return first.select(
        *[c for c in schemas.LOCATION_COLUMNS if c != "is_in_european_union"],
        (F.col("is_in_european_union") == 1).alias("is_in_european_union"),
    )


def location_key_check(locations: DataFrame) -> DataFrame:
    """(geoname_id, locale_code) keys on more than one row, with the first line kept."""
    return (locations.groupBy("geoname_id", "locale_code")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line"))
            .where(F.col("copies") > 1))

