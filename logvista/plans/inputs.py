"""Reading the input tables of a folder and the derived request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvista.operators import parse
from logvista.sources.broker import captured_messages

# Report time and parameters used by the standard reports.
AS_OF = "2024-03-20 00:00:00"
BLOG_HOST = "blog.example.org"
API_HOST = "api.example.org"
# User agents of monitors, relays and feed readers left out of visitor reports.
BOT_PATTERNS = ["%UptimeMonitor%", "%ChatRelay%", "%feed\\_bot%"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the folder, by name."""
    return spark.read.parquet(table_path(folder, name))


def access_messages(spark: SparkSession, folder: str) -> DataFrame:
    return captured_messages(spark, table_path(folder, "access_raw"))


def app_messages(spark: SparkSession, folder: str) -> DataFrame:
    return captured_messages(spark, table_path(folder, "applog_raw"))


def system_messages(spark: SparkSession, folder: str) -> DataFrame:
    return captured_messages(spark, table_path(folder, "syslog_raw"))


def requests(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Typed access log rows parsed from the folder's broker capture."""
    return parse.parse_access_messages(access_messages(spark, folder), keep)


def request_rows(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Typed requests with client address and header fields (``remote_addr`` kept)."""
    return parse.with_request_fields(requests(spark, folder, keep))


def app_rows(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return parse.parse_app_messages(app_messages(spark, folder), keep)


def system_rows(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return parse.parse_system_messages(system_messages(spark, folder), keep)
