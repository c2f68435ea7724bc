"""Streaming enrichment and screening of parsed requests.

* :func:`enrich_stream` adds longest-prefix geolocation attributes from a
  blocks database that is reloaded when older than ``refresh_seconds``.
* :func:`screen_stream` flags requests inside blocklist ranges in force at
  the message's arrival time; the blocklist is reloaded in the same way.
* :func:`trace_stream` attaches stored HTTP requests to app log lines as they
  arrive (stream-static join on the request id).
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logvista.operators import parse, rangejoin
from logvista.plans import applog, blocklist
from logvista.plans.geo import PREFIX_MISS_DEFAULTS
from logvista.sources import geo

#: Columns of the flagged requests that :func:`screen_stream` writes.
FLAGGED = ("arrival timestamp, ts timestamp, host string, remote_addr string, ip string, ip_num bigint, "
           "ranges bigint, batch_id bigint")
ENRICHED_COLUMNS = ["ts", "host", "remote_addr", "uri", "ip"] + geo.PREFIX_ATTRS


class StaleReloader:
    """Holds a lookup table built from a source, rebuilt when older than ``max_age``.

    The built table is checkpointed into the shared checkpoint folder, so each
    micro-batch reads the materialized table instead of recomputing it.
    """

    def __init__(self, load: Callable[[], rangejoin.BucketTable], max_age_seconds: float,
                 clock: Callable[[], float] = time.time):
        self._load = load
        self._max_age = max_age_seconds
        self._clock = clock
        self.loaded_at: float | None = None
        self.loads = 0
        self._table: rangejoin.BucketTable | None = None

    def get(self) -> rangejoin.BucketTable:
        now = self._clock()
        if self._table is None or self.loaded_at is None or now - self.loaded_at > self._max_age:
            built = self._load()
            self._table = rangejoin.BucketTable(built.table.checkpoint(eager=True), built.entries,
                                                built.bucket_bits)
            self.loaded_at = now
            self.loads += 1
        return self._table


def enrich_batch(requests: DataFrame, buckets: rangejoin.BucketTable) -> DataFrame:
    """Parsed requests plus the nine attributes of the most specific containing block."""
    rows = parse.with_request_fields(requests).select("ts", "host", "remote_addr", "uri", "ip", "ip_num")
    with_cands = rangejoin.attach_candidates(rows, "ip_num", buckets)
    match = rangejoin.first_containing(F.col("_cands"), F.col("ip_num"))
    attrs = [F.when(match.isNotNull(), match[a]).otherwise(F.lit(v).cast(t)).alias(a)
             for a, (v, t) in PREFIX_MISS_DEFAULTS.items()]
    return with_cands.select("ts", "host", "remote_addr", "uri", "ip", *attrs)


def enrich_stream(messages: DataFrame, load_blocks: Callable[[], DataFrame], output_path: str,
                  checkpoint: str, refresh_seconds: float = 300, available_now: bool = True,
                  reloader: StaleReloader | None = None) -> StreamingQuery:
    """Stream parsed requests enriched with prefix geolocation into ``output_path``.

    ``load_blocks`` returns the current blocks rows; they are reloaded when
    the loaded version is older than ``refresh_seconds`` at the start of a
    micro-batch. Output is partitioned by ``batch_id`` and each batch replaces
    its own partition, so a replayed batch adds nothing.
    """
    reloader = reloader or StaleReloader(
        lambda: rangejoin.longest_prefix_table(geo.load_geo_prefixes(load_blocks()), geo.PREFIX_ATTRS),
        refresh_seconds)
    requests = parse.parse_access_messages(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = enrich_batch(batch, reloader.get()).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output_path))

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def screen_stream(messages: DataFrame, load_blocklist: Callable[[], DataFrame], output_path: str,
                  checkpoint: str, refresh_seconds: float = 300, available_now: bool = True,
                  reloader: StaleReloader | None = None) -> StreamingQuery:
    """Flag each request whose address is in a 4-byte range in force at arrival.

    In force: ``added_at <= arrival`` and a non-NULL ``expiry >= arrival``,
    where arrival is the broker time of the message. ``load_blocklist`` returns
    the current blocklist, which is reloaded like the blocks of
    :func:`enrich_stream`, so ranges added while the stream runs take effect.
    Only flagged rows are written, and a replayed batch adds nothing.
    """
    reloader = reloader or StaleReloader(
        lambda: rangejoin.containment_table(blocklist.ipv4_ranges(load_blocklist()), "lo", "hi", ["added_at", "expiry"]),
        refresh_seconds)
    requests = parse.parse_access_messages(messages, keep=["kafka_ts"])
    arrival = F.col("arrival")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = parse.with_request_fields(batch).select(
            F.col("kafka_ts").alias("arrival"), "ts", "host", "remote_addr", "ip", "ip_num")
        with_cands = rangejoin.attach_candidates(rows, "ip_num", reloader.get())
        in_force = rangejoin.count_containing(
            F.col("_cands"), F.col("ip_num"),
            lambda c: (c["added_at"] <= arrival) & c["expiry"].isNotNull() & (c["expiry"] >= arrival))
        flagged = with_cands.withColumn("ranges", in_force.cast("bigint")).drop("_cands").where("ranges > 0")
        (flagged.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output_path))

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def trace_stream(app_messages: DataFrame, stored_requests: DataFrame, output_path: str,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Attach stored HTTP requests to app log lines as they stream in.

    ``stored_requests`` is a batch DataFrame of typed requests (complete before
    the stream runs); unmatched lines are kept with NULL request columns.
    """
    app = parse.parse_app_messages(app_messages)
    # The static side of a stream-static join is re-read by every micro-batch:
    # parse the stored requests once and keep only what the join needs.
    requests = (parse.with_request_fields(stored_requests)
                .select("request_id", *applog.HTTP_SUMMARY).checkpoint(eager=True))
    traced = applog.correlate_app_requests(app, requests)
    writer = (traced.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output_path)
