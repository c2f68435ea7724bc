"""Visitor and traffic reports over the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvista import schemas
from logvista.functions import time as tf
from logvista.operators import aggregates, filters, parse
from logvista.plans import inputs
from logvista.session import as_of_micros
from logvista.sources.broker import split_lines

VISITOR_COLUMNS = ["cfip", "cfcountry", "ua", "last_seen", "referrers", "hits"]


def visitor_stats(info: DataFrame, host: str, bots: list[str], as_of, days: int = 7) -> DataFrame:
    """Human visitors of one site over the last ``days``: one row per (cfip, ua),
    newest first, with the distinct countries and referrers, last visit and hits."""
    rows = filters.trailing_window(filters.scope(info, host=host), as_of, days, inclusive=True)
    rows = filters.exclude_agents(rows, bots)
    report = aggregates.visitor_activity(rows, ["cfip", "ua"]).select(*VISITOR_COLUMNS)
    return report.orderBy(F.col("last_seen").desc())


def visitor_stats_by_host(info: DataFrame, bots: list[str], as_of, days: int = 7) -> DataFrame:
    """The visitor summary for every site at once: one row per (host, cfip, ua)."""
    rows = filters.exclude_agents(filters.trailing_window(info, as_of, days, inclusive=True), bots)
    return aggregates.visitor_activity(rows, ["host", "cfip", "ua"]).select(
        "host", "cfip", "ua", "cfcountry", "last_seen", "referrers", "hits")


def register_visitor_views(spark: SparkSession, info: DataFrame, host: str, bots: list[str],
                           as_of, days: int = 7, info_view: str = "request_info",
                           stats_view: str = "visitor_stats_7d") -> DataFrame:
    """Register the request-info view and, on top of it by name, the visitor summary view.

    Returns ``SELECT * FROM <stats_view>``.
    """
    info.createOrReplaceTempView(info_view)
    cutoff_micros = as_of_micros(as_of) - int(days) * 86_400_000_000
    # Spark SQL keeps "\_" and "\%" in string literals, so LIKE sees the escape.
    not_bots = " ".join(
        f"AND coalesce(ua, '') NOT LIKE '{p}'" for p in (b.replace("'", "\\'") for b in bots))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {stats_view} AS
        SELECT cfip,
               array_sort(collect_set(cfcountry)) AS cfcountry,
               ua,
               max(ts) AS last_seen,
               array_sort(collect_set(referrer)) AS referrers,
               count(1) AS hits
        FROM {info_view}
        WHERE host = '{host.replace("'", "''")}'
          AND ts >= timestamp_micros({cutoff_micros})
          {not_bots}
        GROUP BY cfip, ua
        ORDER BY last_seen DESC
    """)
    return spark.sql(f"SELECT * FROM {stats_view}")


def ip_host_activity(info: DataFrame) -> DataFrame:
    """Last request time and request count for every (ip, host) over the whole log."""
    return aggregates.last_seen_and_count(info, ["ip", "host"]).select("ip", "host", "last_seen", "cnt")


def approx_daily_clients(info: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors (cfip, else ip) per UTC day and site.

    HyperLogLog++ sketches merge partially per task, so the cost does not
    depend on how many distinct visitors or how skewed they are.
    """
    visitor = F.when(F.col("cfip") != "", F.col("cfip")).otherwise(F.col("ip"))
    return (info.select(tf.utc_day("ts").alias("day"), "host", visitor.alias("visitor"))
            .groupBy("day", "host")
            .agg(F.approx_count_distinct("visitor", rsd).cast("double").alias("clients"),
                 F.count(F.lit(1)).alias("requests")))


def host_daily_status(requests: DataFrame) -> DataFrame:
    """Per UTC day and site: requests, client and server errors, bytes sent and durations.

    The mean duration is reported to the microsecond, the precision durations arrive in.

    Every measure is a sum, count or extreme, so the aggregation combines
    partially per task and a dominant site costs no more than any other.
    """
    status = F.col("status")
    return (requests.select(tf.utc_day("ts").alias("day"), "host", "status", "size", "duration")
            .groupBy("day", "host")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when((status >= 400) & (status < 500), 1)).alias("client_errors"),
                 F.count(F.when((status >= 500) & (status < 600), 1)).alias("server_errors"),
                 F.sum("size").alias("bytes"),
                 F.round(F.avg("duration"), 6).alias("avg_duration"),
                 F.max("duration").alias("max_duration")))


def late_arrivals(requests_with_arrival: DataFrame) -> DataFrame:
    """Request lines that arrived on a later UTC day than their own day."""
    days = requests_with_arrival.select(tf.utc_day("ts").alias("event_day"),
                                        tf.utc_day("kafka_ts").alias("arrival_day"))
    return (days.where(F.col("event_day") < F.col("arrival_day"))
            .groupBy("event_day", "arrival_day").agg(F.count(F.lit(1)).alias("rows")))


# Jobs over a folder of input tables.

def request_info_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse.request_info(inputs.requests(spark, folder))


def visitor_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    info = parse.request_info(inputs.requests(spark, folder))
    return visitor_stats(info, inputs.BLOG_HOST, inputs.BOT_PATTERNS, inputs.AS_OF, 7)


def visitor_stats_by_host_job(spark: SparkSession, folder: str) -> DataFrame:
    info = parse.request_info(inputs.requests(spark, folder))
    return visitor_stats_by_host(info, inputs.BOT_PATTERNS, inputs.AS_OF, 7)


def register_visitor_views_job(spark: SparkSession, folder: str) -> DataFrame:
    info = parse.request_info(inputs.requests(spark, folder))
    return register_visitor_views(spark, info, inputs.BLOG_HOST, inputs.BOT_PATTERNS, inputs.AS_OF, 7)


def ip_host_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return ip_host_activity(parse.request_info(inputs.requests(spark, folder)))


def approx_daily_clients_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_clients(parse.request_info(inputs.requests(spark, folder)))


def host_daily_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return host_daily_status(inputs.requests(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(inputs.requests(spark, folder, keep=["kafka_ts"]))


def split_stream_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = split_lines(inputs.access_messages(spark, folder))
    return lines.select("topic", "kafka_partition", "kafka_offset", "line_no", "line")


def access_parse_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse.access_line_rejects(inputs.access_messages(spark, folder))


def access_log_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The typed access log of the whole capture, computed in one batch."""
    return inputs.requests(spark, folder).select(*schemas.ACCESS_COLUMNS)
