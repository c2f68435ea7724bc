-- Clients of the last day per address and site with Chinese-locale names.
SELECT c.ip, c.ts, c.cnt, c.host, l.country_name, l.city_name
FROM (SELECT r.ip, r.host, max(r.ts) AS ts, count(*) AS cnt, any_value(f.floor_id) AS geoid
      FROM request_rows r JOIN floor_lookup f USING (source, topic, kafka_partition, kafka_offset, line_no)
      WHERE r.ts > TIMESTAMPTZ '2024-03-19 00:00:00+00'
      GROUP BY r.ip, r.host) c
LEFT JOIN locations_first l ON l.geoname_id = c.geoid AND l.locale_code = 'zh-CN'
ORDER BY c.ts
