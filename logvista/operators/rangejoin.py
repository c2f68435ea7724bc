"""Range lookups of IPv4 addresses: longest prefix, floor (as-of) and containment.

Spark plans a join on ``lo <= ip AND ip <= hi`` as a nested loop. Instead,
every range is exploded over the fixed-width address buckets it touches
(``ip >> bucket_bits``) and the candidates of each bucket are packed into one
sorted array. A request then does an equi-join on its own bucket, which can
match at most one bucket row, and picks from the array with a higher-order
function. Request rows are never multiplied or regrouped. Where many ranges lie in one bucket, its
array is cut into 256 lists by the next bits of the address, and a request looks through one of them.

The bucket table grows with the range table, not with the log. Its number of
candidate entries is counted (or bounded from above) before the join, and it
is broadcast when entries times the estimated entry width stay below a limit.
Above that it is joined with a shuffle in which every bucket row is copied to
``salts`` sub-keys and each request takes a sub-key from a hash of its own
columns, so one hot address spreads over ``salts`` tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

BUCKET_BITS = 16
# Estimated size up to which the bucket table is broadcast; larger tables take
# the salted shuffle join. Set the session option below to change it.
BROADCAST_MAX_BYTES_OPTION = "logvista.rangejoin.broadcastMaxBytes"
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
SALTS = 32
# A bucket with more candidates than this is cut into lists by so many further bits of the address.
LONG_LIST = 64
LIST_BITS = 8
# Estimated bytes per value of a candidate field (strings: a short text).
_FIELD_BYTES = {T.StringType: 24, T.BinaryType: 16}


@dataclass
class BucketTable:
    """Ranges packed per address bucket, with the entry count (exact or an upper bound) that sizes it."""

    table: DataFrame  # columns: _bucket bigint, _lists array<array<struct<...>>>
    entries: int
    bucket_bits: int

    def estimated_bytes(self) -> int:
        """Entries times the estimated width of one candidate, plus the bucket keys."""
        cand = self.table.schema["_lists"].dataType.elementType.elementType
        width = 16 + sum(_FIELD_BYTES.get(type(f.dataType), 8) for f in cand.fields)
        return self.entries * width


# Bucket widths tried by ``choose_bucket_bits``, coarse to fine (a bucket holds
# 2**bits addresses), and the most candidates a lookup should scan in one bucket.
AUTO_BUCKET_BITS = (16, 14, 12, 10, 8)
MAX_BUCKET_LOAD = 256


def choose_bucket_bits(ranges: DataFrame, start: str, end: str,
                       max_load: int = MAX_BUCKET_LOAD) -> int:
    """The coarsest bucket width (largest ``bits``) whose busiest bucket holds at most
    ``max_load`` ranges.

    Dense address space (many small blocks in one /16) makes every lookup scan
    a long candidate array; finer buckets shorten it at the cost of exploding
    wide ranges into more entries. Each width tried, from the coarsest on, takes
    one count of the ranges that touch each bucket.
    """
    valid = ranges.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    for bits in AUTO_BUCKET_BITS[:-1]:
        touched = F.explode(F.sequence(F.shiftright(F.col(start), bits), F.shiftright(F.col(end), bits)))
        busiest = valid.select(touched.alias("_b")).groupBy("_b").count().agg(F.max("count")).first()[0] or 0
        if busiest <= max_load:
            return bits
    return AUTO_BUCKET_BITS[-1]


def bucket_entries(ranges: DataFrame, start: str, end: str, bucket_bits: int = BUCKET_BITS) -> int:
    """Number of entries that the ranges take in all buckets' lists (one aggregate)."""
    valid = ranges.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    bits = min(LIST_BITS, bucket_bits)
    first, last = (F.shiftright(F.col(bound), bucket_bits - bits) for bound in (start, end))
    touched = (valid.select(first.alias("first"), last.alias("last"),
                            F.explode(F.sequence(F.shiftright(first, bits), F.shiftright(last, bits))).alias("bucket")))
    lists = F.least("last", F.col("bucket") * 2**bits + 2**bits - 1) - F.greatest("first", F.col("bucket") * 2**bits) + 1
    each = touched.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(lists).alias("cut"))
    return int(each.agg(F.sum(F.when(F.col("n") > LONG_LIST, F.col("cut")).otherwise(F.col("n")))).first()[0] or 0)


def _lists(cands: Column, bucket_bits: int) -> Column:
    """A bucket's candidates in one list, or in many if it holds a lot; the order stays."""
    bits = min(LIST_BITS, bucket_bits)
    width = 1 << (bucket_bits - bits)
    start = F.call_function("shiftleft", F.col("_bucket"), F.lit(bucket_bits))

    def overlapping(i: Column) -> Column:
        return F.filter(cands, lambda c: (c["_lo"] < start + (i + 1) * width) & (c["_hi"] >= start + i * width))

    parts = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(2**bits - 1).cast("bigint")), overlapping)
    return F.when(F.size(cands) > LONG_LIST, parts).otherwise(F.array(cands))


def list_index(ip: str, lists: str, bucket_bits: int) -> str:
    """SQL for the place of an address's list in its bucket."""
    bits = min(LIST_BITS, bucket_bits)
    return f"CASE WHEN size({lists}) = 1 THEN 0 ELSE CAST(shiftright({ip}, {bucket_bits - bits}) & {2**bits - 1} AS INT) END"


def build_bucket_table(ranges: DataFrame, start: str, end: str, sort_keys: list[Column],
                       payload: list[Column], bucket_bits: int = BUCKET_BITS,
                       entries: int | None = None) -> BucketTable:
    """Pack ranges ``[start, end]`` (inclusive longs) per bucket.

    Each candidate is ``struct(*sort_keys, _lo, _hi, *payload)`` and each
    bucket's array is sorted ascending, so the first candidate that contains
    an address is the preferred one. Ranges with a NULL bound or start after
    end are left out. ``entries`` may pass a known upper bound on the entry
    count; otherwise it is counted exactly.
    """
    valid = ranges.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    lo_b, hi_b = F.shiftright(F.col(start), bucket_bits), F.shiftright(F.col(end), bucket_bits)
    if entries is None:
        entries = bucket_entries(ranges, start, end, bucket_bits)
    cand = F.struct(*sort_keys, F.col(start).alias("_lo"), F.col(end).alias("_hi"), *payload)
    exploded = valid.select(F.explode(F.sequence(lo_b, hi_b)).alias("_bucket"), cand.alias("_c"))
    table = (exploded.groupBy("_bucket").agg(F.array_sort(F.collect_list("_c")).alias("_all"))
             .select("_bucket", _lists(F.col("_all"), bucket_bits).alias("_lists")))
    return BucketTable(table, int(entries), bucket_bits)


def _salt_columns(df: DataFrame) -> list[str]:
    atomic = (T.StringType, T.NumericType, T.TimestampType, T.DateType, T.BooleanType, T.BinaryType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, atomic)]


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast limit for bucket tables, in bytes."""
    value = df.sparkSession.conf.get(BROADCAST_MAX_BYTES_OPTION, None)
    return int(value) if value else BROADCAST_MAX_BYTES


def attach_candidates(df: DataFrame, ip_col: str, buckets: BucketTable,
                      broadcast_max_bytes: int | None = None,
                      salts: int = SALTS) -> DataFrame:
    """Add ``_cands``: the candidates near ``ip_col``, from the bucket that holds it (NULL if none).

    The bucket table is broadcast when its estimated size is within the limit
    (``broadcast_max_bytes``, else the session option); otherwise both sides
    are shuffled on (bucket, salt).
    """
    bucket = F.shiftright(F.col(ip_col), buckets.bucket_bits)
    keyed = df.withColumn("_bucket", bucket)
    near = F.expr(f"get(_lists, {list_index(f'`{ip_col}`', '_lists', buckets.bucket_bits)})")
    limit = broadcast_limit(df) if broadcast_max_bytes is None else broadcast_max_bytes
    if buckets.estimated_bytes() <= limit:
        joined = keyed.join(F.broadcast(buckets.table), "_bucket", "left")
        return joined.withColumn("_cands", near).drop("_bucket", "_lists")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in _salt_columns(df)]), F.lit(salts))
    salted_keys = keyed.withColumn("_salt", salt.cast("int"))
    salted_table = buckets.table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = salted_keys.join(salted_table, ["_bucket", "_salt"], "left")
    return joined.withColumn("_cands", near).drop("_bucket", "_salt", "_lists")


def ranges_around(ranges: DataFrame, start: str, end: str, few: DataFrame, ip_col: str) -> DataFrame:
    """Ranges that hold an address of ``few``, a report's handful of rows; every range is compared with each."""
    asked = F.broadcast(few.select(F.col(ip_col).alias("_asked")).distinct())
    return ranges.join(asked, F.col("_asked").between(F.col(start), F.col(end)), "left_semi")


def first_containing(cands: Column, ip: Column) -> Column:
    """The first candidate whose ``[_lo, _hi]`` holds the address, or NULL."""
    return F.try_element_at(F.filter(cands, lambda c: (c["_lo"] <= ip) & (ip <= c["_hi"])), F.lit(1))


def count_containing(cands: Column, ip: Column, extra=None) -> Column:
    """How many candidates hold the address (and pass ``extra(c)``, if given)."""
    def keep(c):
        cond = (c["_lo"] <= ip) & (ip <= c["_hi"])
        return cond & extra(c) if extra is not None else cond
    return F.coalesce(F.size(F.filter(cands, keep)), F.lit(0))


def longest_prefix_table(prefixes: DataFrame, attrs: list[str], bucket_bits: int = BUCKET_BITS) -> BucketTable:
    """Bucket table of CIDR blocks ordered most specific first, then by ``line_no``."""
    return build_bucket_table(
        prefixes, "network_start", "network_end",
        sort_keys=[(-F.col("prefix_len")).alias("_neg_len"), F.col("line_no").alias("_line")],
        payload=[F.col(a) for a in attrs], bucket_bits=bucket_bits)


def _bits(ranges: DataFrame, start: str, end: str, bucket_bits) -> int:
    return choose_bucket_bits(ranges, start, end) if bucket_bits == "auto" else int(bucket_bits)


def longest_prefix_join(df: DataFrame, prefixes: DataFrame, ip_col: str, attrs: list[str],
                        bucket_bits: int | str = BUCKET_BITS, **join_options) -> DataFrame:
    """Add ``_match``: the most specific block containing the address (largest
    prefix, then smallest ``line_no``), or NULL. Never adds or removes rows.

    ``bucket_bits`` may be ``"auto"`` to size buckets from the block density."""
    bucket_bits = _bits(prefixes, "network_start", "network_end", bucket_bits)
    buckets = longest_prefix_table(prefixes, attrs, bucket_bits)
    with_cands = attach_candidates(df, ip_col, buckets, **join_options)
    return (with_cands.withColumn("_match", first_containing(F.col("_cands"), F.col(ip_col)))
            .drop("_cands"))


# Address block width (bits) that partitions the floor-segment window; its table of
# block minima has at most 2**(32 - SEGMENT_BITS) rows whatever the lookup width.
SEGMENT_BITS = 16


def floor_segments(ranges: DataFrame, segment_bits: int = SEGMENT_BITS) -> DataFrame:
    """Disjoint segments that answer the floor rule by containment.

    For each distinct ``network_start`` (smallest ``line_no`` wins) the floor
    rule maps addresses from the start up to just before the next start to
    this range, and finds its place only up to ``network_end``. So the
    segment ``[start, least(end, next_start - 1)]`` carries the range's
    ``geoname_id`` and any address outside every segment has none.

    Rows are first reduced to one per start; the next start is then the next row
    of the address bucket. The last start of a bucket takes the first start of the
    next non-empty bucket from a table of bucket minima, whose size is bounded by
    the bucket count.
    """
    keyed = ranges.select("network_start", "network_end", "geoname_id", "line_no",
                          F.shiftright(F.col("network_start"), segment_bits).alias("_hb"))
    firsts = (keyed.groupBy("_hb", "network_start")
              .agg(F.min_by(F.struct("network_end", "geoname_id", "line_no"), "line_no").alias("_first"))
              .select("_hb", "network_start", "_first.*")
              .withColumn("_next", F.lead("network_start").over(Window.partitionBy("_hb").orderBy("network_start"))))
    minima = keyed.groupBy("_hb").agg(F.min("network_start").alias("_min"))
    next_min = minima.select(
        "_hb", F.lead("_min").over(Window.orderBy("_hb")).alias("_next_bucket_min"))
    # At most 2**(32 - segment_bits) rows: a proven bound, safe to broadcast.
    joined = firsts.join(F.broadcast(next_min), "_hb", "left")
    next_start = F.coalesce(F.col("_next"), F.col("_next_bucket_min"))
    seg_end = F.when(next_start.isNull(), F.col("network_end")).otherwise(
        F.least(F.col("network_end"), next_start - 1))
    return joined.select("network_start", seg_end.alias("segment_end"), "geoname_id", "line_no")


def floor_table(ranges: DataFrame, bucket_bits: int = BUCKET_BITS) -> BucketTable:
    """Bucket table of floor segments.

    Each segment lies inside its range, so the ranges' own entry count is an
    upper bound for the segments' and sizes the join without computing the
    segments twice.
    """
    bound = bucket_entries(ranges, "network_start", "network_end", bucket_bits)
    segments = floor_segments(ranges)
    return build_bucket_table(segments, "network_start", "segment_end",
                              sort_keys=[F.col("network_start").alias("_start")],
                              payload=[F.col("geoname_id")], bucket_bits=bucket_bits, entries=bound)


def floor_range_join(df: DataFrame, ranges: DataFrame, ip_col: str, out_col: str = "geoname_id",
                     bucket_bits: int | str = BUCKET_BITS, **join_options) -> DataFrame:
    """Add the place id by the floor rule: the range with the greatest start at or
    below the address, if its end is at least the address; else NULL.

    ``bucket_bits`` may be ``"auto"`` to size buckets from the range density."""
    bucket_bits = _bits(ranges, "network_start", "network_end", bucket_bits)
    buckets = floor_table(ranges, bucket_bits)
    with_cands = attach_candidates(df, ip_col, buckets, **join_options)
    match = first_containing(F.col("_cands"), F.col(ip_col))
    return with_cands.withColumn(out_col, match["geoname_id"]).drop("_cands")


def containment_table(ranges: DataFrame, start: str, end: str, payload: list[str],
                      bucket_bits: int = BUCKET_BITS) -> BucketTable:
    """Bucket table of possibly overlapping ranges, for counting or semi-joins."""
    return build_bucket_table(ranges, start, end, sort_keys=[], payload=[F.col(p) for p in payload],
                              bucket_bits=bucket_bits)


def count_ranges_join(df: DataFrame, ranges: DataFrame, ip_col: str, start: str, end: str,
                      payload: list[str] | None = None, extra=None, out_col: str = "ranges",
                      bucket_bits: int | str = BUCKET_BITS, **join_options) -> DataFrame:
    """Add how many ranges contain the address (and pass ``extra(candidate, row)``)."""
    bucket_bits = _bits(ranges, start, end, bucket_bits)
    buckets = containment_table(ranges, start, end, payload or [], bucket_bits)
    with_cands = attach_candidates(df, ip_col, buckets, **join_options)
    ip = F.col(ip_col)
    cond = (lambda c: extra(c)) if extra is not None else None
    return with_cands.withColumn(out_col, count_containing(F.col("_cands"), ip, cond).cast("bigint")).drop("_cands")
