-- Visitor activity per site, client address and user agent over the whole log.
SELECT host, cfip, ua, list_sort(list_distinct(list(cfcountry))) AS cfcountry, max(ts) AS last_seen,
       list_sort(list_distinct(list(referrer))) AS referrers, count(*) AS hits
FROM request_rows
GROUP BY host, cfip, ua
