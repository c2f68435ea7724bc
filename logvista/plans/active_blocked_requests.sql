-- Requests inside ranges in force at 2024-03-20 00:00:00 UTC, with how many such ranges.
SELECT r.ts, r.host, r.remote_addr, r.uri, r.ip, r.ip_num, count(*) AS ranges
FROM request_bytes r
JOIN blocklist_v4 b ON b.rangestart <= r.ip_bytes AND r.ip_bytes <= b.rangeend
WHERE b.expiry IS NOT NULL AND b.expiry >= TIMESTAMPTZ '2024-03-20 00:00:00+00'
GROUP BY r.source, r.topic, r.kafka_partition, r.kafka_offset, r.line_no,
         r.ts, r.host, r.remote_addr, r.uri, r.ip, r.ip_num
