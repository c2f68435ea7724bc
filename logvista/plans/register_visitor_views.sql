-- The visitor summary view selected in full: same rows as the seven-day visitor summary.
SELECT cfip, list_sort(list_distinct(list(cfcountry))) AS cfcountry, ua, max(ts) AS last_seen,
       list_sort(list_distinct(list(referrer))) AS referrers, count(*) AS hits
FROM request_rows
WHERE host = 'blog.example.org'
  AND ts >= TIMESTAMPTZ '2024-03-13 00:00:00+00'
  AND ua NOT LIKE '%UptimeMonitor%' AND ua NOT LIKE '%ChatRelay%' AND ua NOT LIKE '%feed\_bot%' ESCAPE '\'
GROUP BY cfip, ua
ORDER BY last_seen DESC
