, log_events AS (
    SELECT request_id, 'access' AS log, ts, host AS origin, uri AS detail FROM request_rows
    UNION ALL SELECT request_id, 'app', ts, apppath, message FROM app_rows
    UNION ALL SELECT fields['request_id'], 'system', ts, host, coalesce(fields['message'], '') FROM sys_rows
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY ts, log, origin, detail) AS INTEGER) AS position,
       log, ts, origin, detail
FROM log_events
WHERE request_id <> '' AND request_id IN (SELECT request_id FROM request_rows WHERE status BETWEEN 500 AND 599)
