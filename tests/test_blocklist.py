import csv
import datetime as dt
import glob

from logvista.plans import blocklist
from logvista.session import new_run_dir

UTC = dt.timezone.utc
AS_OF = "2024-03-20 00:00:00"


def ranges(spark):
    # Made-up blocklist rows: (id, start bytes, end bytes, expiry, reason, added).
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (1, bytes([10, 0, 0, 0]), bytes([10, 0, 0, 255]), dt.datetime(2024, 3, 20, tzinfo=UTC), "", t),
        (2, bytes([10, 0, 0, 100]), bytes([10, 0, 1, 0]), None, None, t),
        (3, bytes([10, 0, 0, 9]), bytes([10, 0, 0, 1]), dt.datetime(2025, 1, 1, tzinfo=UTC), "x", t),
        (4, bytes(16), bytes([255] * 16), dt.datetime(2025, 1, 1, tzinfo=UTC), "v6", t),
        (5, bytes([200, 0, 0, 0]), bytes([200, 0, 0, 0]), dt.datetime(2024, 3, 19, tzinfo=UTC), "old", t),
        (6, bytes([1, 2, 3]), bytes([1, 2, 3, 4]), dt.datetime(2025, 1, 1, tzinfo=UTC), "bad", t),
        (7, bytes([128, 0, 0, 0]), bytes([128, 0, 0, 1]), dt.datetime(2025, 1, 1, tzinfo=UTC), "hi", t),
    ]
    return spark.createDataFrame(rows, "range_id bigint, rangestart binary, rangeend binary, "
                                       "expiry timestamp, reason string, added_at timestamp")


def requests(spark):
    from logvista.functions import ip as ipf
    rows = [("10.0.0.0", "a"), ("10.0.0.150", "b"), ("10.0.0.5", "c"), ("10.0.1.1", "d"),
            ("200.0.0.0", "e"), ("[2001", "f"), ("128.0.0.1", "g")]
    df = spark.createDataFrame([(dt.datetime(2024, 3, 19, tzinfo=UTC), "h", f"{ip}:1", u, ip) for ip, u in rows],
                               "ts timestamp, host string, remote_addr string, uri string, ip string")
    return df.withColumn("ip_num", ipf.ipv4_to_long("ip"))


def test_screen_and_active(spark):
    screened = {r.uri for r in blocklist.screen_requests(requests(spark), ranges(spark)).collect()}
    assert screened == {"a", "b", "c", "e", "g"}
    active = {r.uri: r.ranges for r in blocklist.active_blocked_requests(requests(spark), ranges(spark), AS_OF).collect()}
    assert active == {"a": 1, "b": 1, "c": 1, "g": 1}


def test_range_check(spark):
    got = {(r.range_id, r.reason) for r in blocklist.blocklist_range_check(ranges(spark)).collect()}
    assert got == {(2, "no_expiry"), (3, "start_after_end"), (6, "bad_length"), (6, "length_mismatch")}


def test_export_reads_back_in_order(spark):
    path = new_run_dir(spark, "export-test")
    out = blocklist.export_blocklist(ranges(spark), path, AS_OF)
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["range_id", "rangestart", "rangeend", "expiry", "reason", "added_at"]
    assert [r[0] for r in rows[1:]] == ["6", "1", "3", "7", "4"]
    assert rows[2][1] == "0A000000" and rows[2][2] == "0A0000FF"
    assert [r.range_id for r in out.collect()] == [6, 1, 3, 7, 4]


def test_merged_ranges_match_brute_force(spark):
    """Nested, touching and repeated ranges of both lengths, up to the last address, over several partitions."""
    import datetime as dt
    import random

    pick, rows, want = random.Random(2), [], []
    day = dt.datetime(2024, 4, 1)
    for size in (4, 16):
        top = 256**size - 1
        covered = []
        for base in (0, 65_280, top - 300):
            for _ in range(60):
                start = base + pick.randrange(300)
                end = min(top, start + pick.choice([0, 0, 1, 2, 30]))
                covered.append((start, end, day + dt.timedelta(hours=pick.randrange(99))))
        rows += [(i, a.to_bytes(size, "big"), b.to_bytes(size, "big"), t) for i, (a, b, t) in enumerate(covered)]
        merged = []
        for a, b, t in sorted(covered):
            if merged and a <= merged[-1][1] + 1:
                merged[-1] = [merged[-1][0], max(b, merged[-1][1]), merged[-1][2] + 1, min(t, merged[-1][3])]
            else:
                merged.append([a, b, 1, t])
        want += [(a.to_bytes(size, "big"), b.to_bytes(size, "big"), n, t) for a, b, n, t in merged]
    rows += [(-1, b"\0\0\0\5", b"\0\0\0\1", day), (-2, b"\0", b"\1", day), (-3, b"\0" * 4, b"\1" * 16, day), (-4, b"\0" * 4, b"\xff" * 4, None)]
    ranges = spark.createDataFrame(rows, "range_id long, rangestart binary, rangeend binary, expiry timestamp")
    got = [(bytes(r[0]), bytes(r[1]), r[2], r[3]) for r in blocklist.merge_ranges(ranges.repartition(6), "2024-03-20").collect()]
    assert sorted(got) == sorted(want)
    assert blocklist.merge_ranges(ranges.limit(0), "2024-03-20").count() == 0


def test_most_events_within_a_day(spark):
    import datetime as dt
    import random

    pick, day = random.Random(4), dt.timedelta(days=1)
    times = {k: [dt.datetime(2024, 3, 1) + dt.timedelta(seconds=pick.choice([1, 43_200]) * pick.randrange(1, 9 * k)) for _ in range(40 * k)] for k in (1, 2, 5)}
    times[9] = [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)]
    events = spark.createDataFrame([(k, t) for k, own in times.items() for t in own], "client long, ts timestamp")
    got = {r.client: (r.most, r["last"]) for r in blocklist.most_within_a_day(events, "client").collect()}
    assert got == {k: (max(sum(t - day < u <= t for u in own) for t in own), max(own)) for k, own in times.items()} and got[9][0] == 1
