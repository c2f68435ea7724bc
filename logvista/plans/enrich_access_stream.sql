-- Streamed requests with the nine attributes of their most specific containing block.
SELECT r.ts, r.host, r.remote_addr, r.uri, r.ip,
       CASE WHEN p.matched THEN p.geoname_id ELSE 0 END AS geoname_id,
       CASE WHEN p.matched THEN p.registered_country_geoname_id ELSE 0 END AS registered_country_geoname_id,
       CASE WHEN p.matched THEN p.represented_country_geoname_id ELSE 0 END AS represented_country_geoname_id,
       CASE WHEN p.matched THEN p.is_anonymous_proxy ELSE 0 END :: SMALLINT AS is_anonymous_proxy,
       CASE WHEN p.matched THEN p.is_satellite_provider ELSE 0 END :: SMALLINT AS is_satellite_provider,
       CASE WHEN p.matched THEN p.postal_code ELSE '?' END AS postal_code,
       CASE WHEN p.matched THEN p.latitude ELSE 0 END :: FLOAT AS latitude,
       CASE WHEN p.matched THEN p.longitude ELSE 0 END :: FLOAT AS longitude,
       CASE WHEN p.matched THEN p.accuracy_radius ELSE 0 END AS accuracy_radius
FROM request_rows r
JOIN prefix_lookup p USING (source, topic, kafka_partition, kafka_offset, line_no)
