"""Parsers for the three log kinds, shared by batch jobs and streaming queries.

Each parser is a narrow projection (no shuffle): one ``from_json`` with a
declared schema, then defaults for missing or mistyped fields. Strings
default to '', numbers to 0; a number or object in a string slot keeps its
JSON text; a non-number in a number slot becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvista import schemas
from logvista.functions import ip as ipf
from logvista.functions import json as jf
from logvista.functions import time as tf
from logvista.sources.broker import split_lines

HANDLED = "handled request"
ACCESS_READ = schemas.with_corrupt_column(schemas.ACCESS_LINE)
APP_READ = schemas.with_corrupt_column(schemas.APP_MESSAGE)
SYSTEM_READ = schemas.with_corrupt_column(schemas.SYSTEM_MESSAGE)


def _object_or_null(text: Column, parsed: Column) -> Column:
    """The parsed record if ``text`` is a JSON object, else NULL.

    ``from_json`` flags a record it could not read fully (broken JSON, or a
    field of the wrong type). Only flagged records are checked again with the
    strict object probe, so valid text is parsed once; a mistyped but valid
    object keeps its other fields.
    """
    flagged = parsed[schemas.CORRUPT].isNotNull()
    whole = F.when(flagged, jf.is_json_object(text)).otherwise(jf.is_one_value(text))
    return F.when(parsed.isNotNull() & whole, parsed)


def _access_fields(j: Column) -> list[Column]:
    req = j["request"]
    return [
        F.coalesce(tf.seconds_to_timestamp(j["ts"], "ms"), tf.epoch()).alias("ts"),
        jf.number_or_zero(j["duration"], "double").alias("duration"),
        jf.text_or_empty(j["user_id"]).alias("user_id"),
        jf.number_or_zero(j["status"], "int").alias("status"),
        jf.number_or_zero(j["size"], "bigint").alias("size"),
        jf.text_or_empty(req["remote_addr"]).alias("remote_addr"),
        jf.text_or_empty(req["proto"]).alias("proto"),
        jf.text_or_empty(req["method"]).alias("method"),
        jf.text_or_empty(req["host"]).alias("host"),
        jf.text_or_empty(req["uri"]).alias("uri"),
        jf.header_list(req["headers"]).alias("req_headers"),
        jf.header_list(j["resp_headers"]).alias("resp_headers"),
    ]


def parse_access_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed requests from access log lines (a ``line`` column).

    Only JSON objects whose ``msg`` is exactly 'handled request' give a row.
    ``ts`` is the line's float seconds times 1000, truncated, as milliseconds.
    Columns named in ``keep`` (e.g. ``kafka_ts``) are carried along.
    """
    keep = keep or []
    parsed = lines.select(*keep, "line", F.from_json("line", ACCESS_READ, jf.STRICT).alias("j"))
    return _typed_requests(parsed, keep)


def parse_access_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed requests from broker messages that hold one or more access log lines.

    Each line is parsed inside the generator that splits the message, so the
    ``msg`` filter applies to the parsed record: a filter on a parsed field
    written after a plain projection would be pushed below it by the
    optimizer and parse every line a second time.
    """
    keep = keep or []
    records = F.transform(F.split(F.col("value"), "\n", -1),
                          lambda line: F.struct(line.alias("line"), F.from_json(line, ACCESS_READ, jf.STRICT).alias("j")))
    exploded = messages.select(*keep, F.explode(records).alias("r")).select(*keep, "r.line", "r.j")
    return _typed_requests(exploded, keep)


def _typed_requests(parsed: DataFrame, keep: list[str]) -> DataFrame:
    j = F.col("j")
    handled = parsed.where(j["msg"] == HANDLED)
    objects = handled.select(*keep, _object_or_null(F.col("line"), j).alias("j")).where(F.col("j").isNotNull())
    return objects.select(*keep, *_access_fields(F.col("j")))


def access_line_rejects(messages: DataFrame) -> DataFrame:
    """Access log lines that parsing drops, with the reason.

    'not_json' for a line that is not a JSON object; 'other_msg' for an
    object whose ``msg`` is absent or not exactly 'handled request'.
    """
    lines = split_lines(messages)
    msg = F.from_json("line", schemas.ACCESS_LINE, jf.STRICT)["msg"]
    reason = (F.when(~jf.is_json_object(F.col("line")), F.lit("not_json"))
              .when(msg.isNull() | (msg != HANDLED), F.lit("other_msg")))
    return (lines.select("topic", "kafka_partition", "kafka_offset", "line_no", "line",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _app_fields(j: Column) -> list[Column]:
    ts, _ = tf.day_of_year_timestamp(j["time"])
    return [
        F.coalesce(ts, tf.epoch()).alias("ts"),
        jf.text_or_empty(j["app"]["path"]).alias("apppath"),
        jf.text_or_empty(j["app"]["version"]).alias("appversion"),
        jf.text_or_empty(j["request_id"]).alias("request_id"),
        jf.text_or_empty(j["message"]).alias("message"),
        jf.number_or_zero(j["logseq"], "bigint").alias("logseq"),
    ]


def parse_app_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed app log row per message (the whole value, newlines included).

    A value that is not a JSON object gives a row of defaults at the epoch.
    """
    keep = keep or []
    parsed = messages.select(*keep, "value", F.from_json("value", APP_READ, jf.STRICT).alias("j"))
    objects = parsed.select(*keep, _object_or_null(F.col("value"), F.col("j")).alias("j"))
    return objects.select(*keep, *_app_fields(F.col("j")))


def app_time_rejects(messages: DataFrame) -> DataFrame:
    """App messages stored at the epoch because the payload or its time is unusable."""
    time_parts = F.from_json("value", schemas.APP_MESSAGE, jf.STRICT)["time"]
    _, usable = tf.day_of_year_timestamp(time_parts)
    reason = (F.when(~jf.is_json_object(F.col("value")), F.lit("not_json"))
              .when(~usable, F.lit("bad_time")))
    return (messages.select("source", "topic", "kafka_partition", "kafka_offset", "value",
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _system_fields(j: Column) -> list[Column]:
    return [
        jf.text_or_empty(j["host"]).alias("host"),
        jf.number_or_zero(j["pid"], "int").alias("pid"),
        jf.text_or_empty(j["tid"]).alias("tid"),
        F.coalesce(tf.seconds_to_timestamp(j["ts"], "us"), tf.epoch()).alias("ts"),
        jf.text_or_empty(j["name"]).alias("name"),
        jf.text_or_empty(j["target"]).alias("target"),
        jf.text_or_empty(j["level"]).alias("level"),
        jf.text_or_empty(j["module_path"]).alias("module_path"),
        jf.text_or_empty(j["file"]).alias("file"),
        jf.number_or_zero(j["line"], "int").alias("line"),
        F.coalesce(F.transform_values(j["fields"], lambda _, value: F.coalesce(value, F.lit("null"))),
                   F.create_map().cast("map<string,string>")).alias("fields"),
        jf.text_or_empty(j["span_id"]).alias("span_id"),
    ]


def parse_system_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed system log row per message; ``ts`` is truncated to microseconds."""
    keep = keep or []
    parsed = messages.select(*keep, "value", F.from_json("value", SYSTEM_READ, jf.STRICT).alias("j"))
    objects = parsed.select(*keep, _object_or_null(F.col("value"), F.col("j")).alias("j"))
    return objects.select(*keep, *_system_fields(F.col("j")))


def system_message_rejects(messages: DataFrame) -> DataFrame:
    """System log messages that are not JSON objects (stored as rows of defaults)."""
    return (messages.where(~jf.is_json_object(F.col("value")))
            .select("source", "topic", "kafka_partition", "kafka_offset", "value"))


def with_request_fields(requests: DataFrame) -> DataFrame:
    """Add client address and common header values to typed requests.

    Adds ``ip`` (``remote_addr`` up to its first ':'), ``ip_num`` (its IPv4
    value or NULL), ``cfip, cfcountry, ua, referrer, origin`` (first value of
    the request header of that exact name, or '') and ``request_id`` (from
    the ``X-Request-Id`` response header).
    """
    req, resp = F.col("req_headers"), F.col("resp_headers")
    return requests.select(
        "*",
        ipf.client_ip("remote_addr").alias("ip"),
        jf.first_header_value(req, "Cf-Connecting-Ip").alias("cfip"),
        jf.first_header_value(req, "Cf-Ipcountry").alias("cfcountry"),
        jf.first_header_value(req, "User-Agent").alias("ua"),
        jf.first_header_value(req, "Referer").alias("referrer"),
        jf.first_header_value(req, "Origin").alias("origin"),
        jf.first_header_value(resp, "X-Request-Id").alias("request_id"),
    ).withColumn("ip_num", ipf.ipv4_to_long("ip"))


def request_info(requests: DataFrame) -> DataFrame:
    """The request-info view: typed requests with ``ip`` in place of ``remote_addr``
    and the first values of the common headers."""
    return with_request_fields(requests).select(*schemas.REQUEST_INFO_COLUMNS)
