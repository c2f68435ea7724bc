from logvista.operators import joins, rangejoin
from logvista.streaming.enrich import StaleReloader


def test_left_any_join_one_match_and_defaults(spark):
    facts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k bigint, v string")
    dim = spark.createDataFrame([(1, 5, "late"), (1, 3, "first"), (3, 1, "other")],
                                "k bigint, line_no bigint, name string")
    out = joins.left_any_join(facts, dim, "k", "line_no", ["name"], defaults={"name": ""})
    assert sorted((r.v, r.name) for r in out.collect()) == [("a", "first"), ("b", "first"), ("c", ""), ("d", "")]


def test_join_localized_names_keeps_unmatched(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "g bigint")
    loc = spark.createDataFrame([(1, "zh-CN", "中国"), (1, "en", "China"), (2, "en", "X")],
                                "geoname_id bigint, locale_code string, country_name string")
    out = joins.join_localized_names(facts, loc, "g", "zh-CN", ["country_name"])
    assert sorted((r.g or 0, r.country_name) for r in out.collect()) == [(0, None), (1, "中国"), (2, None)]


def test_stale_reloader_reloads_only_when_older_than_limit(spark):
    now = [0.0]
    ranges = spark.createDataFrame([(1, 10)], "lo bigint, hi bigint")
    reloader = StaleReloader(lambda: rangejoin.containment_table(ranges, "lo", "hi", []), 300,
                             clock=lambda: now[0])
    reloader.get()
    now[0] = 299.0
    reloader.get()
    assert reloader.loads == 1
    now[0] = 301.0
    reloader.get()
    assert reloader.loads == 2 and reloader.loaded_at == 301.0
