from pyspark.sql import functions as F

from logvista.functions import ip as ipf


def test_ipv4_to_long_edges(spark):
    df = spark.createDataFrame([("8.8.8.8",), ("255.255.255.255",), ("[2001",), ("300.1.1.1",), ("",),
                                ("1.2.3",), ("1.2.3.4.5",), (None,)], "ip string")
    got = [r.n for r in df.select(ipf.ipv4_to_long("ip").alias("n")).collect()]
    assert got == [134744072, 4294967295, None, None, None, None, None, None]


def test_cidr_bounds(spark):
    df = spark.createDataFrame([("10.0.0.77/24",), ("0.0.0.0/0",), ("8.8.8.8/32",), ("1.2.3/24",),
                                ("1.2.3.4/33",), ("300.0.0.0/8",)], "network string")
    rows = ipf.with_cidr_bounds(df).collect()
    got = [(r.prefix_len, r.network_start, r.network_end) for r in rows]
    assert got[:3] == [(24, 167772160, 167772415), (0, 0, 4294967295), (32, 134744072, 134744072)]
    assert got[3:] == [(None, None, None)] * 3


def test_bytes_round_trip(spark):
    df = spark.createDataFrame([(134744072,), (0,), (4294967295,)], "n bigint")
    out = df.select(ipf.long_to_ipv4_bytes("n").alias("b")).select(
        F.hex("b").alias("h"), ipf.ipv4_bytes_to_long("b").alias("n")).collect()
    assert [(r.h, r.n) for r in out] == [("08080808", 134744072), ("00000000", 0), ("FFFFFFFF", 4294967295)]
