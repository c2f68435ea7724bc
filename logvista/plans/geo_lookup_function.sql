-- Floor-rule place id of each distinct client address text.
SELECT DISTINCT r.ip, f.floor_id AS geoname_id
FROM request_rows r
JOIN floor_lookup f USING (source, topic, kafka_partition, kafka_offset, line_no)
