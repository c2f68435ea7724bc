-- Full location rows, every locale, for each client address found by the floor rule.
SELECT a.ip, l.*
FROM (SELECT DISTINCT r.ip, f.floor_id
      FROM request_rows r JOIN floor_lookup f USING (source, topic, kafka_partition, kafka_offset, line_no)) a
JOIN locations_first l ON l.geoname_id = a.floor_id
