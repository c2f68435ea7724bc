-- Requests inside 4-byte ranges in force when their message arrived, with how many such ranges.
SELECT r.kafka_ts AS arrival, r.ts, r.host, r.remote_addr, r.ip, r.ip_num, count(*) AS ranges
FROM request_bytes r
JOIN blocklist_v4 b ON b.rangestart <= r.ip_bytes AND r.ip_bytes <= b.rangeend
WHERE b.added_at <= r.kafka_ts AND b.expiry IS NOT NULL AND b.expiry >= r.kafka_ts
GROUP BY r.source, r.topic, r.kafka_partition, r.kafka_offset, r.line_no,
         r.kafka_ts, r.ts, r.host, r.remote_addr, r.ip, r.ip_num
