, human_rows AS (
    SELECT host, CASE WHEN cfip <> '' THEN cfip ELSE ip END AS client, ts >= TIMESTAMPTZ '2024-03-13 00:00:00+00' AS now
    FROM request_rows
    WHERE ts >= TIMESTAMPTZ '2024-03-06 00:00:00+00'
        AND NOT (ua LIKE '%UptimeMonitor%' OR ua LIKE '%ChatRelay%' OR ua LIKE '%feed\_bot%' ESCAPE '\')
),
came_back AS (
    SELECT host, count(*) AS n
    FROM (SELECT host, client FROM human_rows GROUP BY host, client HAVING bool_or(now) AND bool_or(NOT now))
    GROUP BY host
)
SELECT h.host, count(*) FILTER (WHERE now) AS requests, count(DISTINCT client) FILTER (WHERE now) AS visitors,
       count(*) FILTER (WHERE NOT now) AS prev_requests, count(DISTINCT client) FILTER (WHERE NOT now) AS prev_visitors,
       coalesce(max(b.n), 0) AS returning_visitors
FROM human_rows h LEFT JOIN came_back b ON h.host = b.host
GROUP BY h.host
