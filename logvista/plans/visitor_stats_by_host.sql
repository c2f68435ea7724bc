-- Seven-day human visitors of every site, as of 2024-03-20 00:00:00 UTC.
SELECT host, cfip, ua, list_sort(list_distinct(list(cfcountry))) AS cfcountry, max(ts) AS last_seen,
       list_sort(list_distinct(list(referrer))) AS referrers, count(*) AS hits
FROM request_rows
WHERE ts >= TIMESTAMPTZ '2024-03-13 00:00:00+00'
  AND ua NOT LIKE '%UptimeMonitor%' AND ua NOT LIKE '%ChatRelay%' AND ua NOT LIKE '%feed\_bot%' ESCAPE '\'
GROUP BY host, cfip, ua
