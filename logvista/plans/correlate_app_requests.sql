-- Every app line with the requests of the same request id; unmatched lines keep NULLs.
SELECT a.ts AS app_ts, a.apppath, a.appversion, a.request_id, a.message, a.logseq,
       r.ts AS http_ts, r.host AS http_host, r.uri AS http_uri, r.status AS http_status,
       r.remote_addr AS http_remote_addr
FROM app_rows a
LEFT JOIN request_rows r ON a.request_id <> '' AND r.request_id = a.request_id
