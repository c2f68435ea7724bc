import datetime as dt

from logvista.plans import applog


def app(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, apppath string, appversion string, request_id string, "
                                       "message string, logseq bigint")


def info(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, host string, uri string, status int, remote_addr string, "
                                       "request_id string")


def test_correlate_keeps_unmatched_and_never_matches_empty_ids(spark):
    t = dt.datetime(2024, 3, 1)
    a = app(spark, [(t, "p", "v", "r1", "m0", 0), (t, "p", "v", "r1", "m1", 1), (t, "p", "v", "", "m2", 0),
                    (t, "p", "v", "R1", "m3", 0), (t, "p", "v", "zz", "m4", 0)])
    i = info(spark, [(t, "h", "/a", 200, "1.1.1.1:1", "r1"), (t, "h", "/a", 200, "1.1.1.1:1", "r1"),
                     (t, "h", "/b", 200, "2.2.2.2:1", "")])
    rows = applog.correlate_app_requests(a, i).collect()
    per = {}
    for r in rows:
        per.setdefault(r.message, []).append(r.http_uri)
    assert per == {"m0": ["/a", "/a"], "m1": ["/a", "/a"], "m2": [None], "m3": [None], "m4": [None]}
    orphans = {r.message for r in applog.orphan_app_lines(a, i).collect()}
    assert orphans == {"m3", "m4"}


def test_trace_pages_before_joining(spark):
    base = dt.datetime(2024, 3, 1)
    a = app(spark, [(base + dt.timedelta(minutes=k), "p", "v", f"r{k}", "m", 0) for k in range(8)]
            + [(base + dt.timedelta(minutes=9), "other", "v", "r9", "m", 0)])
    i = info(spark, [(base, "h", "/x", 200, "1.1.1.1:1", "r2")])
    i_full = i.selectExpr("ts", "0d as duration", "'' as user_id", "status", "0L as size", "remote_addr",
                          "'' as proto", "'' as method", "host", "uri",
                          "array() :: array<struct<name:string,values:array<string>>> as req_headers",
                          "array() :: array<struct<name:string,values:array<string>>> as resp_headers",
                          "request_id")
    rows = applog.trace_app_requests(a, i_full, "p", 5, 1).collect()
    assert [(r.request_id, r.http_uri) for r in rows] == [("r2", "/x")]
