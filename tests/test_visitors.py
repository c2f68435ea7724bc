import os

from pyspark.sql import functions as F

from logvista.functions import time as tf
from logvista.operators import parse
from logvista.plans import inputs, visitors


def test_approx_daily_clients_within_allowed_error(spark, data_root):
    for name in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_root, name)
        info = parse.request_info(inputs.requests(spark, folder))
        approx = visitors.approx_daily_clients(info)
        visitor = F.when(F.col("cfip") != "", F.col("cfip")).otherwise(F.col("ip"))
        exact = (info.select(tf.utc_day("ts").alias("day"), "host", visitor.alias("v"))
                 .groupBy("day", "host").agg(F.count_distinct("v").alias("exact"),
                                             F.count(F.lit(1)).alias("n")))
        rows = approx.join(exact, ["day", "host"], "full").collect()
        assert rows
        for r in rows:
            assert r.requests == r.n
            if r.exact >= 100:
                assert abs(r.clients - r.exact) <= 0.05 * r.exact
            else:
                assert abs(r.clients - r.exact) <= 5


def test_visitor_window_bounds_and_bots(spark):
    import datetime as dt
    rows = [(dt.datetime(2024, 3, 13), "1", "a", "feed_bot", "", "blog.example.org"),
            (dt.datetime(2024, 3, 13), "1", "a", "feedXbot", "r", "blog.example.org"),
            (dt.datetime(2024, 3, 12, 23, 59, 59, 999999), "2", "b", "ua", "", "blog.example.org"),
            (dt.datetime(2024, 4, 1), "3", "", "", "", "blog.example.org"),
            (dt.datetime(2024, 3, 15), "4", "c", "ua", "", "Blog.example.org")]
    info = spark.createDataFrame(rows, "ts timestamp, cfip string, cfcountry string, ua string, "
                                       "referrer string, host string")
    got = {(r.cfip, r.ua): (r.cfcountry, r.referrers, r.hits) for r in
           visitors.visitor_stats(info, "blog.example.org", ["%feed\\_bot%"], "2024-03-20 00:00:00").collect()}
    assert got == {("1", "feedXbot"): (["a"], ["r"], 1), ("3", ""): ([""], [""], 1)}
