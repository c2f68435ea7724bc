"""Geolocation loads, lookups and reports over the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvista.functions import time as tf
from logvista.functions.ip import ipv4_to_long
from logvista.operators import aggregates, filters, joins, parse, rangejoin, topk
from logvista.plans import inputs
from logvista.session import new_run_dir, stored_rows
from logvista.sources import geo

# Attribute values reported when no block holds the address.
PREFIX_MISS_DEFAULTS = {
    "geoname_id": (0, "bigint"),
    "registered_country_geoname_id": (0, "bigint"),
    "represented_country_geoname_id": (0, "bigint"),
    "is_anonymous_proxy": (0, "smallint"),
    "is_satellite_provider": (0, "smallint"),
    "postal_code": ("?", "string"),
    "latitude": (0, "float"),
    "longitude": (0, "float"),
    "accuracy_radius": (0, "bigint"),
}


def prefix_attributes(df: DataFrame, prefixes: DataFrame, ip_col: str = "ip_num",
                      keep_match_flag: bool = False, **join_options) -> DataFrame:
    """Add the nine attributes of the most specific block holding the address.

    A miss (or no address) gives 0 for numbers and '?' for the postal code;
    ``_matched`` tells a miss from a block whose attributes are zero.
    """
    matched = rangejoin.longest_prefix_join(df, prefixes, ip_col, geo.PREFIX_ATTRS, **join_options)
    attrs = [F.when(F.col("_match").isNotNull(), F.col("_match")[a])
             .otherwise(F.lit(value).cast(type_name)).alias(a)
             for a, (value, type_name) in PREFIX_MISS_DEFAULTS.items()]
    out = matched.select(*df.columns, *attrs, F.col("_match").isNotNull().alias("_matched"))
    return out if keep_match_flag else out.drop("_matched")


def prefix_geolocate(rows: DataFrame, prefixes: DataFrame, **join_options) -> DataFrame:
    """Request rows (with ``ip``/``ip_num``) plus the nine prefix-lookup attributes."""
    base = rows.select("ts", "host", "remote_addr", "uri", "ip", "ip_num")
    return prefix_attributes(base, prefixes, "ip_num", **join_options)


def floor_geolocate(rows: DataFrame, ranges: DataFrame, **join_options) -> DataFrame:
    base = rows.select("ts", "host", "remote_addr", "ip", "ip_num")
    return rangejoin.floor_range_join(base, ranges, "ip_num", "geoname_id", **join_options)


def register_geo_function(spark: SparkSession, ranges: DataFrame, name: str = "geoname_id_by_ipv4",
                          bucket_bits: int = rangejoin.BUCKET_BITS) -> None:
    """Register ``name(text) -> bigint``: the floor-rule place id of an address text.

    Built from SQL functions: ``<name>_ipv4_num`` reads the address,
    ``<name>_candidates`` fetches a bucket's segment array with a subquery
    correlated only by bucket equality (so it plans as an equi-join, not a
    nested loop), and the public function picks the containing segment.
    """
    table = rangejoin.floor_table(ranges, bucket_bits).table
    view = f"{name}_buckets"
    table.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_ipv4_num(ip STRING) RETURNS BIGINT
        RETURN CASE WHEN ip RLIKE '^[0-9]+\\\\.[0-9]+\\\\.[0-9]+\\\\.[0-9]+\\\\z'
                     AND try_cast(split_part(ip, '.', 1) AS BIGINT) <= 255
                     AND try_cast(split_part(ip, '.', 2) AS BIGINT) <= 255
                     AND try_cast(split_part(ip, '.', 3) AS BIGINT) <= 255
                     AND try_cast(split_part(ip, '.', 4) AS BIGINT) <= 255
                THEN ((try_cast(split_part(ip, '.', 1) AS BIGINT) * 256
                       + try_cast(split_part(ip, '.', 2) AS BIGINT)) * 256
                       + try_cast(split_part(ip, '.', 3) AS BIGINT)) * 256
                       + try_cast(split_part(ip, '.', 4) AS BIGINT)
           END
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_candidates(bucket BIGINT)
        RETURN (SELECT first(b._lists) FROM {view} b WHERE b._bucket = bucket)
    """)
    lists = table.schema["_lists"].dataType
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_near(lists {lists.simpleString()}, num BIGINT)
        RETURNS {lists.elementType.simpleString()}
        RETURN get(lists, {rangejoin.list_index("num", "lists", int(bucket_bits))})
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(ip STRING) RETURNS BIGINT
        RETURN try_element_at(
                 filter({name}_near({name}_candidates(shiftright({name}_ipv4_num(ip), {int(bucket_bits)})), {name}_ipv4_num(ip)),
                        c -> c._lo <= {name}_ipv4_num(ip) AND {name}_ipv4_num(ip) <= c._hi),
                 1).geoname_id
    """)


# Reports.

def recent_geo_requests(requests: DataFrame, prefixes: DataFrame, locations: DataFrame,
                        host: str, as_of, n: int = 10) -> DataFrame:
    """The ``n`` newest requests of one site in the last day, with place names.

    The newest rows are taken first (both lookups keep row counts), so the
    lookups touch only ``n`` rows. Names come from the first loaded location
    row of the place, whatever its locale; no block or no row gives ''.
    """
    recent = filters.trailing_window(filters.scope(requests, host=host), as_of, 1,
                                     inclusive=True, truncate_to_second=True)
    newest = stored_rows(parse.with_request_fields(topk.latest_rows(recent, n, "ts", ["remote_addr", "uri"])), "newest")
    # Only blocks that hold one of these few addresses are packed into the lookup table.
    around = rangejoin.ranges_around(prefixes, "network_start", "network_end", newest, "ip_num")
    located = prefix_attributes(newest, around, "ip_num", keep_match_flag=True)
    located = located.withColumn("_place", F.when(F.col("_matched"), F.col("geoname_id")))
    names = ["country_name", "subdivision_1_name", "subdivision_2_name", "city_name"]
    joined = joins.left_any_join(located, locations.withColumnRenamed("geoname_id", "_place"), "_place",
                                 "line_no", names, defaults={c: "" for c in names})
    name_cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in names]
    return (joined.select("ts", "remote_addr", "uri", "method", "status", "size", *name_cols)
            .orderBy(F.col("ts").desc(), F.col("remote_addr"), F.col("uri")))


def client_geo_summary(info: DataFrame, ranges: DataFrame, locations: DataFrame,
                       locale: str, as_of) -> DataFrame:
    """Clients of the last day per (ip, host), oldest first, with localized names.

    Rows are reduced to one per (ip, host) before the lookup, which then runs
    once per client instead of once per request.
    """
    recent = filters.trailing_window(info, as_of, 1, inclusive=False)
    clients = aggregates.last_seen_and_count(recent, ["ip", "host"], "ts", "cnt")
    keyed = clients.withColumn("_ip_num", ipv4_to_long("ip"))
    located = rangejoin.floor_range_join(keyed, ranges, "_ip_num", "_geoid")
    joined = joins.join_localized_names(located, locations, "_geoid", locale, ["country_name", "city_name"])
    return (joined.select("ip", "ts", "cnt", "host", "country_name", "city_name")
            .orderBy(F.col("ts").asc()))


def daily_requests_by_country(rows: DataFrame, prefixes: DataFrame, locations: DataFrame,
                              locale: str = "en") -> DataFrame:
    """Requests and distinct client addresses per UTC day and client country.

    Requests are first reduced to one row per (day, ip) with a count; only that
    reduced table meets the address blocks and the location names.
    """
    clients = (rows.groupBy(tf.utc_day("ts").alias("day"), "ip", "ip_num").agg(F.count(F.lit(1)).alias("_n")))
    reduced = (prefix_attributes(clients, prefixes, "ip_num", keep_match_flag=True)
               .select("day", "ip", "_n", F.when(F.col("_matched"), F.col("geoname_id")).alias("_geoid")))
    names = (locations.where(F.col("locale_code") == locale)
             .select(F.col("geoname_id").alias("_geoid"), "country_iso_code"))
    joined = reduced.join(names, "_geoid", "left")
    country = F.coalesce(F.col("country_iso_code"), F.lit(""))
    # An address text always finds the same place, so after the reduction each
    # address occurs once per (day, country): counting rows counts distinct
    # clients without the extra expand-and-shuffle of a distinct count.
    return (joined.groupBy("day", country.alias("country"))
            .agg(F.sum("_n").alias("requests"), F.count(F.lit(1)).alias("clients")))


def distinct_client_ips(info: DataFrame) -> DataFrame:
    """Distinct ip texts with their request count and last time (partial aggregation)."""
    return (info.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"), F.max("ts").alias("last_seen"))
            .withColumn("ip_num", ipv4_to_long("ip")))


def geo_lookup_disagreements(info: DataFrame, prefixes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Addresses where the longest-prefix and floor lookups give different place ids."""
    ips = distinct_client_ips(info).where(F.col("ip_num").isNotNull())
    with_prefix = rangejoin.longest_prefix_join(ips, prefixes, "ip_num", ["geoname_id"])
    with_prefix = with_prefix.withColumn("prefix_id", F.col("_match")["geoname_id"]).drop("_match")
    both = rangejoin.floor_range_join(with_prefix, ranges, "ip_num", "floor_id")
    return (both.where(~F.col("prefix_id").eqNullSafe(F.col("floor_id")))
            .select("ip", "prefix_id", "floor_id", "requests"))


def unlocated_clients(info: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Addresses no block covers (including non-IPv4 text), with traffic and last time."""
    ips = distinct_client_ips(info)
    matched = rangejoin.longest_prefix_join(ips, prefixes, "ip_num", ["geoname_id"])
    return matched.where(F.col("_match").isNull()).select("ip", "requests", "last_seen")


def locate_ips(info: DataFrame, ranges: DataFrame, locations: DataFrame) -> DataFrame:
    """Full location rows in every loaded locale for each client address (floor rule)."""
    ips = info.select("ip").distinct().withColumn("ip_num", ipv4_to_long("ip"))
    located = rangejoin.floor_range_join(ips, ranges, "ip_num", "geoname_id").where(
        F.col("geoname_id").isNotNull())
    return located.select("ip", "geoname_id").join(locations, "geoname_id", "inner").select(
        "ip", "geoname_id", *[c for c in locations.columns if c != "geoname_id"])


# Jobs over a folder of input tables.

def _blocks(spark, folder):
    return inputs.read_table(spark, folder, "geo_blocks")


def _locations(spark, folder):
    return inputs.read_table(spark, folder, "geo_locations")


def load_with_reports(spark: SparkSession, loaded: DataFrame, reports: dict[str, DataFrame],
                      name: str) -> DataFrame:
    """Write a load's side reports (rejected rows, repeated keys) and return the load.

    The reports go to a fresh folder under the shared root, one Parquet table each.
    """
    root = new_run_dir(spark, name)
    for report, df in reports.items():
        df.write.mode("errorifexists").parquet(f"{root}/{report}")
    return loaded


def load_geo_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    blocks = _blocks(spark, folder)
    ranges = geo.load_geo_ranges(blocks)
    return load_with_reports(spark, ranges, {"rejected_networks": geo.geo_block_rejects(blocks),
                                             "repeated_starts": geo.geo_range_key_check(ranges)},
                             "geo-ranges-load")


def load_geo_prefixes_job(spark: SparkSession, folder: str) -> DataFrame:
    blocks = _blocks(spark, folder)
    return load_with_reports(spark, geo.load_geo_prefixes(blocks),
                             {"rejected_networks": geo.geo_block_rejects(blocks)}, "geo-prefixes-load")


def load_geo_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    locations = _locations(spark, folder)
    return load_with_reports(spark, geo.load_geo_locations(locations),
                             {"repeated_keys": geo.location_key_check(locations)}, "geo-locations-load")


def geo_block_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geo_block_rejects(_blocks(spark, folder))


def geo_range_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geo_range_key_check(geo.load_geo_ranges(_blocks(spark, folder)))


def location_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return geo.location_key_check(_locations(spark, folder))


def prefix_geolocate_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = inputs.request_rows(spark, folder)
    return prefix_geolocate(rows, geo.load_geo_prefixes(_blocks(spark, folder)))


def floor_geolocate_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = inputs.request_rows(spark, folder)
    return floor_geolocate(rows, geo.load_geo_ranges(_blocks(spark, folder)))


def geo_lookup_function_job(spark: SparkSession, folder: str) -> DataFrame:
    register_geo_function(spark, geo.load_geo_ranges(_blocks(spark, folder)))
    parse.request_info(inputs.requests(spark, folder)).createOrReplaceTempView("request_info")
    return spark.sql("""
        SELECT ip, geoname_id_by_ipv4(ip) AS geoname_id
        FROM (SELECT DISTINCT ip FROM request_info)
    """)


def geo_lookup_disagreements_job(spark: SparkSession, folder: str) -> DataFrame:
    blocks = _blocks(spark, folder)
    info = parse.request_info(inputs.requests(spark, folder))
    return geo_lookup_disagreements(info, geo.load_geo_prefixes(blocks), geo.load_geo_ranges(blocks))


def unlocated_clients_job(spark: SparkSession, folder: str) -> DataFrame:
    info = parse.request_info(inputs.requests(spark, folder))
    return unlocated_clients(info, geo.load_geo_prefixes(_blocks(spark, folder)))


def locate_ips_job(spark: SparkSession, folder: str) -> DataFrame:
    info = parse.request_info(inputs.requests(spark, folder))
    return locate_ips(info, geo.load_geo_ranges(_blocks(spark, folder)),
                      geo.load_geo_locations(_locations(spark, folder)))


def recent_geo_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return recent_geo_requests(inputs.requests(spark, folder),
                               geo.load_geo_prefixes(_blocks(spark, folder)),
                               _locations(spark, folder), inputs.API_HOST, inputs.AS_OF, 10)


def client_geo_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    info = parse.request_info(inputs.requests(spark, folder))
    return client_geo_summary(info, geo.load_geo_ranges(_blocks(spark, folder)),
                              geo.load_geo_locations(_locations(spark, folder)), "zh-CN", inputs.AS_OF)


def daily_requests_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = inputs.request_rows(spark, folder)
    return daily_requests_by_country(rows, geo.load_geo_prefixes(_blocks(spark, folder)),
                                     geo.load_geo_locations(_locations(spark, folder)), "en")
