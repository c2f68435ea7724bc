-- Request lines that arrived on a later UTC day than their own day.
SELECT CAST(ts AS DATE) AS event_day, CAST(kafka_ts AS DATE) AS arrival_day, count(*) AS rows
FROM request_rows
WHERE CAST(ts AS DATE) < CAST(kafka_ts AS DATE)
GROUP BY ALL
