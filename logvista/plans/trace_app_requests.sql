-- The sixth newest line of one application with every request carrying its request id.
, paged AS (
    SELECT * FROM app_rows WHERE apppath = 'apps/team0/portal/main.js'
    ORDER BY ts DESC, request_id, logseq, message
    LIMIT 1 OFFSET 5
)
SELECT a.ts AS app_ts, a.apppath, a.appversion, a.request_id, a.message, a.logseq,
       r.ts AS http_ts, r.duration AS http_duration, r.user_id AS http_user_id, r.status AS http_status,
       r.size AS http_size, r.remote_addr AS http_remote_addr, r.proto AS http_proto, r.method AS http_method,
       r.host AS http_host, r.uri AS http_uri, r.req_headers AS http_req_headers,
       r.resp_headers AS http_resp_headers
FROM paged a
LEFT JOIN requests r ON a.request_id <> '' AND r.request_id = a.request_id
