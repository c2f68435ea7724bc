"""Broker message sources, batch and streaming.

A broker message carries ``topic, kafka_partition, kafka_offset, kafka_ts,
source, value``. Live clusters are read with Spark's Kafka source; captured
messages (Parquet with the same columns) are read with the file source, which
keeps the same exactly-once bookkeeping in the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvista import schemas

#: Most that one micro-batch takes of a backlog: bytes of captured files, or messages of a live broker.
BATCH_BYTES = 8 << 30
BATCH_MESSAGES = 20_000_000

def captured_messages(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Captured broker messages as a batch DataFrame.

    A capture stored in few large row groups scans as few tasks; when the
    scan has fewer partitions than ``min_partitions`` (default: the cluster's
    parallelism) the messages are spread evenly before parsing. Large inputs
    already scan in many splits and are left as they are.
    """
    messages = spark.read.schema(schemas.BROKER_MESSAGE).parquet(path)
    return spread(messages, min_partitions)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition evenly only if ``df`` has fewer than ``min_partitions`` partitions."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD view (remote clients) read the input as it is.
        return df
    return df.repartition(target) if current < target else df


def captured_message_stream(spark: SparkSession, folder: str, name: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured broker messages as a stream: each new Parquet file in ``folder`` is new input.

    With ``name``, only that capture of the folder is read: a single file, or a folder of files.

    A micro-batch takes so many files at most, or about ``BATCH_BYTES`` of them by default. What is
    left follows in the next ones, so a long backlog neither fills the memory nor is lost.
    """
    reader = spark.readStream.schema(schemas.BROKER_MESSAGE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    # As a pattern, the path may name a file too; a plain one must be a folder.
    return reader.load(f"{folder.rstrip('/')}/{{{name}}}" if name else folder)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                         source: str, starting_offsets: str = "earliest",
                         extra_options: dict | None = None) -> DataFrame:
    """Messages of one broker cluster as a stream, in the envelope used everywhere else.

    Offsets are tracked in the query checkpoint, so a restart resumes where the
    last committed micro-batch ended (at-least-once from the broker, made
    exactly-once by idempotent sinks). Messages that the broker has dropped before
    they were read stop the query with an error.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("maxOffsetsPerTrigger", str(BATCH_MESSAGES)))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
        F.lit(source).alias("source"), F.col("value").cast("string").alias("value"),
    )


def merge_streams(*streams: DataFrame) -> DataFrame:
    """Several clusters feeding one table: a union without deduplication."""
    merged = streams[0]
    for other in streams[1:]:
        merged = merged.unionByName(other)
    return merged


def split_lines(messages: DataFrame) -> DataFrame:
    """One row per non-empty line of each message, split on '\\n' only.

    ``line_no`` counts lines within the message from 1, empty lines included
    in the count; '\\r' stays part of its line. Other message columns are kept.
    """
    keep = [c for c in messages.columns if c != "value"]
    exploded = messages.select(*keep, F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    return (exploded.where(F.col("line") != "")
            .select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
