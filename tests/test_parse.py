import datetime as dt
import json

from pyspark.sql import functions as F

from logvista.operators import parse
from tests.conftest import messages


def access_line(**over):
    # Made-up access log record for the test.
    rec = {"level": "info", "ts": 1704067200.9999, "logger": "http.log.access", "msg": "handled request",
           "request": {"remote_addr": "192.0.2.7:51000", "proto": "HTTP/2.0", "method": "GET",
                       "host": "blog.example.org", "uri": "/p/1",
                       "headers": {"User-Agent": ["Firefox"], "Cf-Connecting-Ip": ["198.18.0.8"]}},
           "user_id": "u8", "duration": 0.012, "size": 6900, "status": 200,
           "resp_headers": {"X-Request-Id": ["r1"]}}
    rec.update(over)
    return json.dumps(rec, ensure_ascii=False)


def test_access_ts_truncates_to_millis(spark):
    row = parse.parse_access_messages(messages(spark, [access_line()])).first()
    assert row.ts == dt.datetime(2024, 1, 1, 0, 0, 0, 999000)


def test_access_filters_other_messages_and_broken_json(spark):
    values = [access_line(), access_line(msg="tls handshake error"),
              access_line()[:40], "panic: worker stopped",
              access_line() + "\n\n" + access_line(uri="/p/2") + "\n"]
    rows = parse.parse_access_messages(messages(spark, values)).collect()
    assert len(rows) == 3
    rejects = {(r.kafka_offset, r.line_no, r.reason)
               for r in parse.access_line_rejects(messages(spark, values)).collect()}
    assert rejects == {(1, 1, "other_msg"), (2, 1, "not_json"), (3, 1, "not_json")}


def test_access_defaults_and_mistyped_fields(spark):
    line = json.dumps({"msg": "handled request", "status": "200", "size": None,
                       "request": {"host": 7, "headers": {"A": "x", "B": ["2"], "B2": [1, 2]}}})
    row = parse.parse_access_messages(messages(spark, [line])).first()
    assert row.status == 0 and row.size == 0 and row.user_id == "" and row.host == "7"
    assert [(h.name, h.values) for h in row.req_headers] == [("A", []), ("B", ["2"]), ("B2", [])]
    assert row.resp_headers == []
    assert row.ts == dt.datetime(1970, 1, 1)


def test_request_info_headers_first_value_exact_case(spark):
    # Repeated and lower-case header names, written as raw JSON text.
    line = ('{"msg":"handled request","request":{"remote_addr":"[2001:db8::1]:443","headers":'
            '{"user-agent":["lower"],"Referer":[],"Cf-Ipcountry":["DE","US"],'
            '"Cf-Ipcountry":["CN"]}},"resp_headers":{"X-Request-Id":["abc"]}}')
    row = parse.request_info(parse.parse_access_messages(messages(spark, [line]))).first()
    assert (row.ip, row.ua, row.referrer, row.cfcountry, row.request_id) == ("[2001", "", "", "DE", "abc")


def test_app_time_rules(spark):
    # Made-up app log messages for the test.
    values = [
        json.dumps({"time": [2024, 60, 3661, 987654321], "app": {"path": "a", "version": "v"},
                    "request_id": "r", "message": "m\nline2", "logseq": 3}),
        json.dumps({"time": [2024, 400, 10, 0], "app": {"path": "a"}}),
        json.dumps({"time": [2024, 60, None, 5]}),
        json.dumps({"time": [1969, 1, 0, 0]}),
        json.dumps({"message": 5, "logseq": "x"}),
        '{"time":[2024,1',
    ]
    rows = parse.parse_app_messages(messages(spark, values)).collect()
    ts = [r.ts for r in rows]
    assert ts[0] == dt.datetime(2024, 2, 29, 1, 1, 1, 987000)
    assert ts[1] == dt.datetime(2025, 2, 3, 0, 0, 10)
    assert ts[2:] == [dt.datetime(1970, 1, 1)] * 4
    assert rows[0].message == "m\nline2" and rows[0].logseq == 3
    assert rows[4].message == "5" and rows[4].logseq == 0 and rows[5].apppath == ""
    rejects = {(r.kafka_offset, r.reason) for r in parse.app_time_rejects(messages(spark, values)).collect()}
    assert rejects == {(2, "bad_time"), (3, "bad_time"), (4, "bad_time"), (5, "not_json")}


def test_system_log_fields(spark):
    # Made-up system log messages for the test.
    values = [json.dumps({"host": "n", "pid": "pid-7", "ts": 1704067200.25, "level": "warn",
                          "fields": {"elapsed_ms": 12, "detail": "x", "o": {"a": 1}}, "line": 9}),
              '{"host":"n"', json.dumps({"host": "m"})]
    rows = parse.parse_system_messages(messages(spark, values)).collect()
    assert rows[0].pid == 0 and rows[0].line == 9 and rows[0].level == "warn"
    assert rows[0].fields == {"elapsed_ms": "12", "detail": "x", "o": '{"a":1}'}
    assert rows[0].ts == dt.datetime(2024, 1, 1, 0, 0, 0, 250000)
    assert rows[1].host == "" and rows[1].fields == {} and rows[2].span_id == ""
    rejects = parse.system_message_rejects(messages(spark, values)).collect()
    assert [r.kafka_offset for r in rejects] == [1]


def test_split_lines_keeps_carriage_return_and_numbers(spark):
    from logvista.sources.broker import split_lines
    lines = split_lines(messages(spark, ["a\r\n\nb", "", "c\n"])).orderBy("kafka_offset", "line_no").collect()
    assert [(r.kafka_offset, r.line_no, r.line) for r in lines] == [(0, 1, "a\r"), (0, 3, "b"), (2, 1, "c")]
    assert lines[0].topic == "t" and F is not None


def test_truncated_inside_nested_object_is_not_a_request(spark):
    # Made-up lines cut off inside the nested request object and inside "app".
    cut = access_line()[:access_line().index('"method"') + 9]
    rows = parse.parse_access_messages(messages(spark, [cut, access_line()])).collect()
    assert len(rows) == 1
    assert [r.reason for r in parse.access_line_rejects(messages(spark, [cut]))
            .collect()] == ["not_json"]
    app_cut = '{"time":[2024,56,67496,260473966],"app":{"path":"apps/team2/f'
    row = parse.parse_app_messages(messages(spark, [app_cut])).first()
    assert row.ts == dt.datetime(1970, 1, 1) and row.apppath == "" and row.logseq == 0


def test_line_parser_equals_message_parser(spark, small):
    from logvista.sources.broker import captured_messages, split_lines

    msgs = captured_messages(spark, f"{small}/access_raw.parquet")
    by_line = parse.parse_access_lines(split_lines(msgs))
    by_message = parse.parse_access_messages(msgs)
    assert sorted(map(str, by_line.collect())) == sorted(map(str, by_message.collect()))
