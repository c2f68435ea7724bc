"""Continuously maintained visitor activity per (host, cfip, ua).

A stateful streaming aggregation keeps, per group, the distinct countries
and referrers, the last visit and the hit count. Each micro-batch emits only
the groups it changed (update mode); ``foreachBatch`` stores them under their
batch id, and the current view is the newest version of each group. State
lives in the checkpoint (RocksDB provider), so a restart resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logvista.operators import parse

KEYS = ["host", "cfip", "ua"]
ACTIVITY_COLUMNS = ["host", "cfip", "ua", "cfcountry", "last_seen", "referrers", "hits"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def activity_stream(messages: DataFrame, output_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start the stateful visitor-activity query over broker messages."""
    spark = messages.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    info = parse.request_info(parse.parse_access_messages(messages))
    state = info.groupBy(*KEYS).agg(
        F.collect_set("cfcountry").alias("cfcountry"),
        F.max("ts").alias("last_seen"),
        F.collect_set("referrer").alias("referrers"),
        F.count(F.lit(1)).alias("hits"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            *KEYS, F.array_sort("cfcountry").alias("cfcountry"), "last_seen",
            F.array_sort("referrers").alias("referrers"), "hits",
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output_path))

    writer = (state.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_activity(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest stored version of each group (partial aggregation by key)."""
    versions = spark.read.parquet(output_path)
    others = [c for c in ACTIVITY_COLUMNS if c not in KEYS]
    latest = versions.groupBy(*KEYS).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_v"))
    return latest.select(*KEYS, *[F.col("_v")[c].alias(c) for c in others])
