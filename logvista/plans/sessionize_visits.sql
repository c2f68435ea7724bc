, human_rows AS (
    SELECT host, CASE WHEN cfip <> '' THEN cfip ELSE ip END AS client, ua, ts, uri, referrer
    FROM request_rows
    WHERE NOT (ua LIKE '%UptimeMonitor%' OR ua LIKE '%ChatRelay%' OR ua LIKE '%feed\_bot%' ESCAPE '\')
),
gaps AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY host, client, ua ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM human_rows
),
visits AS (
    SELECT *, sum(opens) OVER (PARTITION BY host, client, ua ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT host, client, ua, min(ts) AS started, max(ts) AS ended, count(*) AS requests, count(DISTINCT uri) AS pages,
       first(uri ORDER BY ts, uri, referrer) AS entry_uri, first(referrer ORDER BY ts, uri, referrer) AS entry_referrer,
       first(uri ORDER BY ts DESC, uri DESC) AS exit_uri
FROM visits
GROUP BY host, client, ua, visit
