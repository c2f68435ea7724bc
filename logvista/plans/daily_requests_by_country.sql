-- Requests and distinct client addresses per UTC day and client country (English names).
SELECT CAST(r.ts AS DATE) AS day,
       coalesce(CASE WHEN p.matched THEN l.country_iso_code END, '') AS country,
       count(*) AS requests, count(DISTINCT r.ip) AS clients
FROM request_rows r
JOIN prefix_lookup p USING (source, topic, kafka_partition, kafka_offset, line_no)
LEFT JOIN locations_first l ON l.geoname_id = p.geoname_id AND l.locale_code = 'en'
GROUP BY ALL
