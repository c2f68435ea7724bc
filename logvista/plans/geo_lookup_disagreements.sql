-- Addresses whose longest-prefix and floor place ids differ.
SELECT r.ip, any_value(CASE WHEN p.matched THEN p.geoname_id END) AS prefix_id,
       any_value(f.floor_id) AS floor_id, count(*) AS requests
FROM request_rows r
JOIN prefix_lookup p USING (source, topic, kafka_partition, kafka_offset, line_no)
JOIN floor_lookup f USING (source, topic, kafka_partition, kafka_offset, line_no)
WHERE r.ip_num IS NOT NULL
GROUP BY r.ip
HAVING any_value(CASE WHEN p.matched THEN p.geoname_id END) IS DISTINCT FROM any_value(f.floor_id)
