"""Blocklist screening, validation and export.

Blocklist ranges hold big-endian address bytes: 4 for IPv4, 16 for IPv6.
Only 4-byte ranges can hold an IPv4 client; their bounds are turned into
longs, whose order equals the unsigned byte order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvista.functions import ip as ipf
from logvista.operators import ordered, parse, rangejoin, topk
from logvista.plans import inputs
from logvista.session import as_of_literal, new_run_dir, stored_rows

BLOCKLIST_COLUMNS = ["range_id", "rangestart", "rangeend", "expiry", "reason", "added_at"]


def ipv4_ranges(blocklist: DataFrame) -> DataFrame:
    """4-byte ranges with numeric bounds ``lo``/``hi`` (start after end never matches)."""
    return (blocklist.where((F.length("rangestart") == 4) & (F.length("rangeend") == 4))
            .select("*", ipf.ipv4_bytes_to_long("rangestart").alias("lo"),
                    ipf.ipv4_bytes_to_long("rangeend").alias("hi")))


def active_ranges(blocklist: DataFrame, as_of) -> DataFrame:
    """Ranges still in force at ``as_of``: expiry at or after it; NULL expiry is out."""
    return blocklist.where(F.col("expiry").isNotNull() & (F.col("expiry") >= as_of_literal(as_of)))


def count_blocking_ranges(rows: DataFrame, blocklist: DataFrame, ip_col: str = "ip_num",
                          out_col: str = "ranges", extra=None, payload: list[str] | None = None,
                          **join_options) -> DataFrame:
    """Add how many 4-byte ranges hold the address (bounds included)."""
    return rangejoin.count_ranges_join(rows, ipv4_ranges(blocklist), ip_col, "lo", "hi",
                                       payload=payload, extra=extra, out_col=out_col, **join_options)


def screen_requests(rows: DataFrame, blocklist: DataFrame, **join_options) -> DataFrame:
    """Requests whose address lies in at least one range, expiry ignored; each once."""
    counted = count_blocking_ranges(rows.select("ts", "host", "remote_addr", "uri", "ip", "ip_num"),
                                    blocklist, **join_options)
    return counted.where(F.col("ranges") > 0).drop("ranges")


def active_blocked_requests(rows: DataFrame, blocklist: DataFrame, as_of, **join_options) -> DataFrame:
    """Requests inside a range in force at ``as_of``, with how many such ranges."""
    base = rows.select("ts", "host", "remote_addr", "uri", "ip", "ip_num")
    counted = count_blocking_ranges(base, active_ranges(blocklist, as_of), **join_options)
    return counted.where(F.col("ranges") > 0)


def blocklisted_requests(requests: DataFrame, blocklist: DataFrame, latest: int = 10, n: int = 2) -> DataFrame:
    """Of the ``latest`` newest requests, up to ``n`` whose address is blocklisted.

    Selection comes first: a blocked request outside the newest ``latest`` is
    never returned. Expiry is not checked. Adds ``ip``, the 4 address bytes.
    """
    newest = topk.latest_rows(requests, latest, "ts", ["remote_addr", "uri"])
    keyed = stored_rows(newest.withColumn("_ip_num", ipf.ipv4_to_long(ipf.client_ip("remote_addr"))), "newest")
    around = rangejoin.ranges_around(ipv4_ranges(blocklist), "lo", "hi", keyed, "_ip_num")
    counted = rangejoin.count_ranges_join(keyed, around, "_ip_num", "lo", "hi", out_col="_ranges")
    blocked = counted.where(F.col("_ranges") > 0)
    out = blocked.select(*requests.columns, ipf.long_to_ipv4_bytes("_ip_num").alias("ip"))
    return topk.latest_rows(out, n, "ts", ["remote_addr", "uri"])


def blocklist_range_check(blocklist: DataFrame) -> DataFrame:
    """One row per (range_id, reason) for ranges that can never match or never expire."""
    ls, le = F.length("rangestart"), F.length("rangeend")
    reasons = F.array(
        F.when(~ls.isin(4, 16) | ~le.isin(4, 16), F.lit("bad_length")),
        F.when(ls != le, F.lit("length_mismatch")),
        # Binary values compare as unsigned bytes.
        F.when((ls == le) & (F.col("rangestart") > F.col("rangeend")), F.lit("start_after_end")),
        F.when(F.col("expiry").isNull(), F.lit("no_expiry")),
    )
    return (blocklist.select("range_id", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()))


def ordered_active_ranges(blocklist: DataFrame, as_of) -> DataFrame:
    """Unexpired ranges ordered IPv4 first, then by start bytes (unsigned), then id."""
    return (active_ranges(blocklist, as_of).select(*BLOCKLIST_COLUMNS)
            .orderBy(F.length("rangestart"), F.col("rangestart"), F.col("range_id")))


def export_blocklist(blocklist: DataFrame, path: str, as_of) -> DataFrame:
    """Write the unexpired ranges, every column, as one ordered CSV file with a header.

    Binary bounds are written as upper-case hex. The export holds one row per
    blocklist range (it does not grow with the logs), which a single writer
    task handles; the sort itself is distributed and ``coalesce(1)`` keeps
    the range-partitioned order.
    """
    ordered = ordered_active_ranges(blocklist, as_of)
    as_text = ordered.select(
        "range_id", F.hex("rangestart").alias("rangestart"), F.hex("rangeend").alias("rangeend"),
        "expiry", "reason", "added_at")
    (as_text.coalesce(1).write.mode("errorifexists").option("header", "true")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    return ordered


def _following(address: Column) -> Column:
    """Hex text of the next address. After the last one comes 'G', which sorts behind all others."""
    kept, digit, full = (F.regexp_extract(address, "^(.*?)([0-9A-E])(F*)$", group) for group in (1, 2, 3))
    raised = F.translate(digit, "0123456789ABCDE", "123456789ABCDEF")
    return F.when(digit == "", "G").otherwise(F.concat(kept, raised, F.translate(full, "F", "0")))


def merge_ranges(blocklist: DataFrame, as_of) -> DataFrame:
    """The fewest disjoint ranges that cover the addresses of all ranges in force at ``as_of``.

    Ranges that overlap or follow one another directly become one; 4-byte and 16-byte addresses never
    mix. Rows with bounds of other or unequal lengths, or that start after their end, are left out.
    Adds how many ``ranges`` went in and when the first of them expires (``next_expiry``).

    In order of their starts, a range opens a new one if it starts beyond the address after the greatest
    end so far. That running greatest end is carried from part to part of the sorted table.
    """
    size = F.length("rangestart")
    start, end = F.hex("rangestart"), F.hex("rangeend")
    valid = (active_ranges(blocklist, as_of)
             .where(size.isin(4, 16) & (size == F.length("rangeend")) & (F.col("rangestart") <= F.col("rangeend")))
             .select(size.alias("size"), start.alias("start"), end.alias("end"), "expiry"))
    rows = ordered.in_order(valid, "size", "start", "end")
    reach = F.struct("size", _following(F.col("end")).alias("next"))
    reached = ordered.running_before(rows, reach, "reached")
    opens = F.col("reached").isNull() | (F.col("reached.size") < F.col("size")) | (F.col("start") > F.col("reached.next"))
    marked = reached.select(*rows.columns, opens.cast("long").alias("opens"))
    numbered = ordered.running_before(marked, F.col("opens"), "opened", F.sum, ordered.sum_ignoring_nulls)
    merged = numbered.groupBy((F.coalesce("opened", F.lit(0)) + F.col("opens")).alias("range")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("ranges"), F.min("expiry").alias("next_expiry"))
    return merged.select(F.unhex("start").alias("rangestart"), F.unhex("end").alias("rangeend"), "ranges", "next_expiry")


DAY_MICROS = 86_400_000_000


def most_within_a_day(events: DataFrame, key: str) -> DataFrame:
    """For each key, the most events that lie less than 24 hours apart, and the last event.

    ``events`` has the key and ``ts``. Every event counts from its time on, and is taken back 24 hours
    later; the running sum of both is the number of events within the day before. Sums run inside
    each calendar day, and the days' totals are carried on, so that a key with very many events
    spreads over as many tasks as it has days.
    """
    at = events.groupBy(key, F.unix_micros("ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    mark = lambda time, change, real: F.struct(time.alias("at"), change.alias("change"), F.lit(real).alias("real"))
    marks = at.select(key, F.inline(F.array(mark(F.col("at"), F.col("n"), True), mark(F.col("at") + DAY_MICROS, -F.col("n"), False))))
    marks = marks.withColumn("day", F.floor(F.col("at") / F.lit(DAY_MICROS)))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marks.groupBy(key, "day").agg(F.sum("change").alias("change"))
               .select(key, "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    # Marks of the same time count together: the default frame ends with the last of them.
    inside = F.sum("change").over(Window.partitionBy(key, "day").orderBy("at"))
    return (marks.withColumn("inside", inside).where("real").join(carried, [key, "day"])
            .groupBy(key).agg(F.max(F.col("inside") + F.col("carried")).alias("most"), F.timestamp_micros(F.max("at")).alias("last")))


def propose_entries(info: DataFrame, blocklist: DataFrame, as_of, least_errors: int = 5) -> DataFrame:
    """Client addresses with many client errors (status 400 to 499) within 24 hours that no range in force covers.

    Addresses of proxies, which pass on requests of others, are never proposed.
    """
    address = F.when(F.col("cfip") != "", F.col("cfip")).otherwise(F.col("ip"))
    errors = info.where("status between 400 and 499").select(ipf.ipv4_to_long(address).alias("client"), "ts").where("client is not null")
    busy = most_within_a_day(errors, "client").where(F.col("most") >= least_errors)
    proxies = info.where("cfip <> ''").select("ip").distinct().select(ipf.ipv4_to_long("ip").alias("client"))
    open_ones = count_blocking_ranges(busy.join(proxies, "client", "left_anti"), active_ranges(blocklist, as_of), "client").where("ranges = 0")
    own = ipf.long_to_ipv4_bytes("client")
    return open_ones.select(own.alias("rangestart"), own.alias("rangeend"), F.col("most").alias("errors"), F.col("last").alias("last_error"))


# Jobs over a folder of input tables.

def _blocklist(spark, folder):
    return inputs.read_table(spark, folder, "blocklist")


def blocklisted_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return blocklisted_requests(inputs.requests(spark, folder), _blocklist(spark, folder), 10, 2)


def screen_requests_blocklist_job(spark: SparkSession, folder: str) -> DataFrame:
    return screen_requests(inputs.request_rows(spark, folder), _blocklist(spark, folder))


def active_blocked_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_blocked_requests(inputs.request_rows(spark, folder), _blocklist(spark, folder),
                                   inputs.AS_OF)


def blocklist_range_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return blocklist_range_check(_blocklist(spark, folder))


def export_blocklist_job(spark: SparkSession, folder: str) -> DataFrame:
    target = new_run_dir(spark, "blocklist-export")
    return export_blocklist(_blocklist(spark, folder), target, inputs.AS_OF)


def merge_blocklist_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_ranges(_blocklist(spark, folder), inputs.AS_OF)


def propose_blocklist_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return propose_entries(parse.request_info(inputs.requests(spark, folder)), _blocklist(spark, folder), inputs.AS_OF)
