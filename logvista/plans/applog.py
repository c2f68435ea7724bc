"""Application log reports: tracing app lines to the HTTP requests that caused them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logvista import schemas
from logvista.functions import time as tf
from logvista.operators import parse, topk
from logvista.plans import inputs

HTTP_SUMMARY = ["ts", "host", "uri", "status", "remote_addr"]


# Sub-keys that spread app lines without a request id over several tasks.
EMPTY_ID_SALTS = 32


def _atomic_columns(df: DataFrame) -> list[str]:
    atomic = (T.StringType, T.NumericType, T.TimestampType, T.DateType, T.BooleanType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, atomic)]


def attach_requests(app: DataFrame, info_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Left join of app lines to every request with the same request id.

    The join key is ``(_k1, _k2)``. Requests that carry an id use
    ``(-1, id)``; app lines with an id use ``(-1, id)`` too, so they match
    exactly. App lines with an empty id match nothing: they get
    ``(salt, '')`` with a salt in 0..EMPTY_ID_SALTS-1 taken from a hash of the
    line, which no request has. So one scan and one join keep them, and a
    large share of lines without an id spreads over many tasks instead of
    all hashing to the key ''.
    """
    app_cols = [F.col("ts").alias("app_ts")] + [F.col(c) for c in schemas.APP_COLUMNS if c != "ts"]
    keyed = (info_rows.where(F.col("request_id") != "")
             .select(F.lit(-1).alias("_k1"), F.col("request_id").alias("_k2"),
                     *[F.col(c).alias(f"http_{c}") for c in columns]))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in _atomic_columns(app)]), F.lit(EMPTY_ID_SALTS)).cast("int")
    app_keyed = app.select(
        "*", F.when(F.col("request_id") != "", F.lit(-1)).otherwise(salt).alias("_k1"),
        F.col("request_id").alias("_k2"))
    joined = app_keyed.join(keyed, ["_k1", "_k2"], "left")
    return joined.select(*app_cols, *[F.col(f"http_{c}") for c in columns])


def correlate_app_requests(app: DataFrame, info_rows: DataFrame) -> DataFrame:
    """Every app line with the requests that caused it (NULL request columns if none)."""
    return attach_requests(app, info_rows, HTTP_SUMMARY)


def trace_app_requests(app: DataFrame, info_rows: DataFrame, apppath: str,
                       offset: int = 5, n: int = 1) -> DataFrame:
    """Page one application's log (newest first) and attach every matching request.

    Paging comes first; ties are broken by request id, then logseq, then message.
    """
    paged = topk.page_rows(app.where(F.col("apppath") == apppath), offset, n, "ts",
                           ["request_id", "logseq", "message"])
    # The page has ``n`` rows at most, so its ids can meet the whole log without moving it.
    wanted = F.broadcast(paged.select("request_id").distinct())
    return attach_requests(paged, info_rows.join(wanted, "request_id", "left_semi"), schemas.ACCESS_COLUMNS)


def orphan_app_lines(app: DataFrame, info_rows: DataFrame) -> DataFrame:
    """App lines naming a request id that no request carries (empty ids excluded)."""
    ids = info_rows.where(F.col("request_id") != "").select(F.col("request_id").alias("_key"))
    named = app.where(F.col("request_id") != "")
    return named.join(ids, named["request_id"] == ids["_key"], "left_anti").select(*schemas.APP_COLUMNS)


def system_log_levels(system_rows: DataFrame) -> DataFrame:
    """System log lines per UTC month, host and level, with the level case folded."""
    return (system_rows.select(tf.month_key("ts").alias("month"), "host",
                               F.upper(F.col("level")).alias("level"))
            .groupBy("month", "host", "level").agg(F.count(F.lit(1)).alias("lines")))


def failed_request_timeline(info: DataFrame, app: DataFrame, system: DataFrame) -> DataFrame:
    """Access, application and system log lines of every request that failed on the server, in order.

    A request failed if any of its access lines has a status of 500 to 599. System lines name
    their request in ``fields``. Only lines of failed requests are moved.
    """
    failed = info.where("status between 500 and 599 and request_id <> ''").select("request_id").distinct()
    field = lambda name: F.coalesce(F.try_element_at("fields", F.lit(name)), F.lit(""))
    events = (info.select("request_id", F.lit("access").alias("log"), "ts", F.col("host").alias("origin"), F.col("uri").alias("detail"))
              .union(app.select("request_id", F.lit("app"), "ts", "apppath", "message"))
              .union(system.select(field("request_id"), F.lit("system"), "ts", "host", field("message"))))
    position = F.row_number().over(Window.partitionBy("request_id").orderBy("ts", "log", "origin", "detail"))
    return (events.where("request_id <> ''").join(failed, "request_id", "left_semi")
            .select("request_id", position.alias("position"), "log", "ts", "origin", "detail"))


# Jobs over a folder of input tables.

def correlate_app_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return correlate_app_requests(inputs.app_rows(spark, folder), inputs.request_rows(spark, folder))


def trace_app_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return trace_app_requests(inputs.app_rows(spark, folder), inputs.request_rows(spark, folder),
                              "apps/team0/portal/main.js", 5, 1)


def orphan_app_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_app_lines(inputs.app_rows(spark, folder), inputs.request_rows(spark, folder))


def app_time_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse.app_time_rejects(inputs.app_messages(spark, folder))


def system_log_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse.system_message_rejects(inputs.system_messages(spark, folder))


def system_log_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    return system_log_levels(inputs.system_rows(spark, folder))


def app_log_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.app_rows(spark, folder).select(*schemas.APP_COLUMNS)


def system_log_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.system_rows(spark, folder).select(*schemas.SYSTEM_COLUMNS)


def failed_request_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return failed_request_timeline(parse.request_info(inputs.requests(spark, folder)), inputs.app_rows(spark, folder),
                                   inputs.system_rows(spark, folder))
