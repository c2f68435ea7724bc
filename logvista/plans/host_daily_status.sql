-- Requests, client and server errors, bytes and durations per UTC day and site.
SELECT CAST(ts AS DATE) AS day, host, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400 AND status < 500) AS client_errors,
       count(*) FILTER (WHERE status >= 500 AND status < 600) AS server_errors,
       sum(size) AS bytes, round(avg(duration), 6) AS avg_duration, max(duration) AS max_duration
FROM requests
GROUP BY ALL
