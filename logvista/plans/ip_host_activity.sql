-- Last request time and request count for every client address and site.
SELECT ip, host, max(ts) AS last_seen, count(*) AS cnt
FROM request_rows
GROUP BY ip, host
