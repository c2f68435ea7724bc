-- Client addresses no block covers, with their traffic.
SELECT r.ip, count(*) AS requests, max(r.ts) AS last_seen
FROM request_rows r
JOIN prefix_lookup p USING (source, topic, kafka_partition, kafka_offset, line_no)
WHERE NOT p.matched
GROUP BY r.ip
