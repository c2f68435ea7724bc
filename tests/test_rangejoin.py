import bisect
import random

from pyspark.sql import functions as F

from logvista.functions import ip as ipf
from logvista.operators import rangejoin
from logvista.sources import geo


def blocks_df(spark, rows):
    # Made-up blocks: (network, geoname_id, line_no).
    full = [(n, g, 0, 0, 0, 0, None, 1.0, 2.0, 5, line) for n, g, line in rows]
    return spark.createDataFrame(
        full, "network string, geoname_id bigint, registered_country_geoname_id bigint, "
              "represented_country_geoname_id bigint, is_anonymous_proxy smallint, "
              "is_satellite_provider smallint, postal_code string, latitude float, longitude float, "
              "accuracy_radius bigint, line_no bigint")


def addresses(spark, ips):
    return spark.createDataFrame([(ip,) for ip in ips], "ip string").withColumn("ip_num", ipf.ipv4_to_long("ip"))


def lookups(spark, blocks, ips, **opts):
    pre = geo.load_geo_prefixes(blocks)
    ranges = geo.load_geo_ranges(blocks)
    a = addresses(spark, ips)
    p = rangejoin.longest_prefix_join(a, pre, "ip_num", ["geoname_id", "postal_code"], **opts)
    p = p.select("ip", F.col("_match.geoname_id").alias("prefix_id"))
    f = rangejoin.floor_range_join(a, ranges, "ip_num", "floor_id", **opts).select("ip", "floor_id")
    return {r.ip: (r.prefix_id, r.floor_id) for r in p.join(f, "ip").collect()}


def test_nested_blocks_prefix_versus_floor(spark):
    blocks = blocks_df(spark, [("10.0.0.0/8", 1, 2), ("10.1.0.0/16", 2, 3)])
    got = lookups(spark, blocks, ["10.1.2.3", "10.2.0.1", "11.0.0.1", "[2001"])
    assert got == {"10.1.2.3": (2, 2), "10.2.0.1": (1, None), "11.0.0.1": (None, None), "[2001": (None, None)}


def test_repeated_networks_take_first_line(spark):
    blocks = blocks_df(spark, [("10.0.0.0/24", 7, 5), ("10.0.0.0/24", 8, 4), ("10.0.0.99/24", 9, 6)])
    got = lookups(spark, blocks, ["10.0.0.5"])
    assert got == {"10.0.0.5": (8, 8)}


def _random_blocks(seed, n):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        plen = rnd.choice([8, 12, 16, 20, 24, 28, 30, 32])
        addr = rnd.randrange(0, 2 ** 32) if rnd.random() < 0.5 else rnd.randrange(10 << 24, 12 << 24)
        net = ".".join(str((addr >> s) & 255) for s in (24, 16, 8, 0))
        rows.append((f"{net}/{plen}", rnd.randrange(1, 50), i + 2))
    return rows


def _brute(rows, ip):
    best_prefix, cands = None, []
    for net, gid, line in rows:
        a, p = net.split("/")
        v = sum(int(o) << s for o, s in zip(a.split("."), (24, 16, 8, 0)))
        size = 1 << (32 - int(p))
        start = v - v % size
        cands.append((start, line, start + size - 1, gid))
        if start <= ip <= start + size - 1:
            key = (-int(p), line)
            if best_prefix is None or key < best_prefix[0]:
                best_prefix = (key, gid)
    firsts = {}
    for start, line, end, gid in sorted(cands):
        firsts.setdefault(start, (end, gid))
    starts = sorted(firsts)
    i = bisect.bisect_right(starts, ip) - 1
    floor = None
    if i >= 0 and firsts[starts[i]][0] >= ip:
        floor = firsts[starts[i]][1]
    return (best_prefix[1] if best_prefix else None, floor)


def test_bucketed_joins_equal_brute_force_broadcast_and_salted(spark):
    rows = _random_blocks(7, 150) + [(f"10.0.{i}.0/24", 100 + i, 500 + i) for i in range(0, 40, 3)]
    rnd = random.Random(3)
    ips = [rnd.randrange(10 << 24, 12 << 24) for _ in range(300)] + [rnd.randrange(0, 2 ** 32) for _ in range(100)]
    # Bounds of every block, their neighbours and midpoints: several blocks share a bucket.
    for net, _, _ in rows:
        a, p = net.split("/")
        v = sum(int(o) << s for o, s in zip(a.split("."), (24, 16, 8, 0)))
        size = 1 << (32 - int(p))
        start = v - v % size
        ips += [x for x in (start - 1, start, start + size // 2, start + size - 1, start + size) if 0 <= x < 2 ** 32]
    texts = [".".join(str((v >> s) & 255) for s in (24, 16, 8, 0)) for v in ips]
    expected = {t: _brute(rows, v) for t, v in zip(texts, ips)}
    blocks = blocks_df(spark, rows)
    assert lookups(spark, blocks, texts) == expected
    assert lookups(spark, blocks, texts, broadcast_max_bytes=0, salts=4) == expected
    assert lookups(spark, blocks, texts, bucket_bits=12) == expected


def test_count_ranges_overlaps_and_bounds(spark):
    ranges = spark.createDataFrame([(1, 100, 200), (2, 150, 300), (3, 300, 100), (4, 200, 200)],
                                   "id int, lo bigint, hi bigint")
    pts = spark.createDataFrame([(100,), (200,), (250,), (301,), (None,)], "ip bigint")
    got = {r.ip: r.ranges for r in rangejoin.count_ranges_join(pts, ranges, "ip", "lo", "hi").collect()}
    assert got == {100: 1, 200: 3, 250: 1, 301: 0, None: 0}


def test_lookup_plans_have_no_nested_loop(spark):
    blocks = blocks_df(spark, [("10.0.0.0/8", 1, 2)])
    a = addresses(spark, ["10.0.0.1"])
    for df in (rangejoin.longest_prefix_join(a, geo.load_geo_prefixes(blocks), "ip_num", ["geoname_id"]),
               rangejoin.floor_range_join(a, geo.load_geo_ranges(blocks), "ip_num")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_session_option_switches_to_salted_join(spark):
    blocks = blocks_df(spark, [("10.0.0.0/8", 1, 2)])
    a = addresses(spark, ["10.0.0.1", "11.0.0.1"])
    spark.conf.set(rangejoin.BROADCAST_MAX_BYTES_OPTION, "0")
    try:
        df = rangejoin.longest_prefix_join(a, geo.load_geo_prefixes(blocks), "ip_num", ["geoname_id"])
        plan = df._jdf.queryExecution().executedPlan().toString()
        got = {r.ip: (r._match.geoname_id if r._match else None) for r in df.collect()}
    finally:
        spark.conf.unset(rangejoin.BROADCAST_MAX_BYTES_OPTION)
    assert "BroadcastHashJoin" not in plan or "_salt" in plan
    assert got == {"10.0.0.1": 1, "11.0.0.1": None}


def test_auto_bucket_bits_follow_density(spark):
    dense = spark.createDataFrame([((10 << 24) + 256 * i, (10 << 24) + 256 * i + 255) for i in range(200)],
                                  "lo bigint, hi bigint")
    assert rangejoin.choose_bucket_bits(dense, "lo", "hi", max_load=64) == 14
    assert rangejoin.choose_bucket_bits(dense, "lo", "hi", max_load=256) == 16


def test_dense_buckets_are_cut_into_short_lists(spark):
    """65,536 single addresses in one bucket under wider blocks: a lookup sees a list of a few hundred."""
    from pyspark.sql import functions as F

    from logvista.operators import rangejoin

    dense = spark.range(65_536).select((F.col("id") + 10 * 2**24).alias("network_start"), F.lit(32).alias("prefix_len"), F.col("id").alias("line_no"))
    wide = spark.createDataFrame([(10 * 2**24, 8, -1), (10 * 2**24 + 256, 24, -2)], "network_start long, prefix_len int, line_no long")
    blocks = (dense.where("id % 3 > 0").unionByName(wide)
              .withColumn("network_end", F.col("network_start") + F.pow(2, 32 - F.col("prefix_len")).cast("long") - 1))
    asked = spark.createDataFrame([(10 * 2**24 + i,) for i in (0, 1, 257, 258, 65_535, 70_000)] + [(None,), (5,)], "ip long")
    table = rangejoin.longest_prefix_table(blocks, ["line_no"])
    near = rangejoin.attach_candidates(asked, "ip", table)
    assert near.agg(F.max(F.size("_cands"))).first()[0] <= 256 + 2
    total = table.table.select(F.explode("_lists").alias("l")).agg(F.sum(F.size("l"))).first()[0]
    assert total == table.entries
    got = {r.ip: r._match and r._match.line_no for r in rangejoin.longest_prefix_join(asked, blocks, "ip", ["line_no"]).collect()}
    assert got == {10 * 2**24: -1, 10 * 2**24 + 1: 1, 10 * 2**24 + 257: 257, 10 * 2**24 + 258: -2, 10 * 2**24 + 65_535: -1, 10 * 2**24 + 70_000: -1, None: None, 5: None}
