"""Near-misses of JSON, addresses and times; all rows are made up for the test."""
import datetime as dt

from logvista.functions import ip
from logvista.operators import parse
from tests.conftest import messages

GOOD = '{"msg": "handled request", "ts": 1710000000.5, "duration": 0.5, "size": 2.0, "status": 200.0}'


def test_each_line_is_a_request_or_a_reject(spark):
    bad = [GOOD + " junk", GOOD + "{}", GOOD + "," + GOOD, GOOD.replace('"', "'"), "[1]", "panic: x", "{"]
    odd = GOOD.replace('"duration": 0.5', '"duration": "NaN"')
    values = messages(spark, [GOOD, odd, *bad])
    requests = parse.parse_access_messages(values).collect()
    assert len(requests) == 2
    assert [(r.status, r["size"]) for r in requests] == [(200, 2), (200, 2)]
    assert sorted(r.duration for r in requests) == [0.0, 0.5]
    rejects = parse.access_line_rejects(values).collect()
    assert sorted(r.line for r in rejects) == sorted(bad) and {r.reason for r in rejects} == {"not_json"}


def test_system_rows_keep_null_fields_and_far_times(spark):
    values = messages(spark, ['{"host": "a", "ts": 9100000000.0, "fields": {"x": null, "y": 1}}', '{"host": "b"} {"host": "c"}'])
    rows = {r.host: r for r in parse.parse_system_messages(values).collect()}
    assert rows["a"].ts.replace(tzinfo=dt.timezone.utc).year == 2258
    assert rows["a"].fields == {"x": "null", "y": "1"}
    assert set(rows) == {"a", ""}


def test_addresses_end_with_the_text(spark):
    rows = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\n",)], "a string")
    assert [r[0] for r in rows.select(ip.ipv4_to_long("a")).collect()] == [16909060, None]
    nets = spark.createDataFrame([("1.2.3.0/24",), ("1.2.3.0/24\n",)], "network string")
    assert [r.prefix_len for r in ip.with_cidr_bounds(nets).collect()] == [24, None]


def test_dense_starts_need_linear_work(spark):
    from logvista.operators.rangejoin import floor_segments
    from pyspark.sql import functions as F

    ranges = spark.range(65536).select(F.col("id").alias("network_start"), F.col("id").alias("network_end"),
                                       F.col("id").alias("geoname_id"), F.col("id").alias("line_no"))
    plan = floor_segments(ranges)
    assert plan.where("segment_end = network_start").count() == 65536
