-- Every request with the place id of the nearest range start at or below its address.
SELECT r.ts, r.host, r.remote_addr, r.ip, r.ip_num, f.floor_id AS geoname_id
FROM request_rows r
JOIN floor_lookup f USING (source, topic, kafka_partition, kafka_offset, line_no)
