, page_rows AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, host, string_split(uri, '?')[1] AS page, status, kafka_ts,
           CASE WHEN cfip <> '' THEN cfip ELSE ip END AS client,
           ua LIKE '%UptimeMonitor%' OR ua LIKE '%ChatRelay%' OR ua LIKE '%feed\_bot%' ESCAPE '\' AS bot
    FROM request_rows
),
late_days AS (SELECT DISTINCT day FROM page_rows WHERE kafka_ts >= TIMESTAMP '2024-03-19 00:00:00')
SELECT day, host, page, count(*) AS views, count(*) FILTER (WHERE status >= 400) AS errors,
       count(DISTINCT client) AS visitors, day IN (SELECT day FROM late_days) AS refreshed
FROM page_rows
WHERE NOT bot
GROUP BY day, host, page
