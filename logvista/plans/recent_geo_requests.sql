-- The ten newest api.example.org requests of the last day with place names of any locale.
, newest AS (
    SELECT * FROM request_rows
    WHERE host = 'api.example.org' AND ts >= TIMESTAMPTZ '2024-03-19 00:00:00+00'
    ORDER BY ts DESC, remote_addr, uri
    LIMIT 10
), first_any AS (
    SELECT * FROM geo_locations QUALIFY row_number() OVER (PARTITION BY geoname_id ORDER BY line_no) = 1
)
SELECT n.ts, n.remote_addr, n.uri, n.method, n.status, n.size,
       coalesce(CASE WHEN p.matched THEN l.country_name END, '') AS country_name,
       coalesce(CASE WHEN p.matched THEN l.subdivision_1_name END, '') AS subdivision_1_name,
       coalesce(CASE WHEN p.matched THEN l.subdivision_2_name END, '') AS subdivision_2_name,
       coalesce(CASE WHEN p.matched THEN l.city_name END, '') AS city_name
FROM newest n
JOIN prefix_lookup p USING (source, topic, kafka_partition, kafka_offset, line_no)
LEFT JOIN first_any l ON l.geoname_id = p.geoname_id
ORDER BY n.ts DESC
