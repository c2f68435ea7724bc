-- Per-request client address and first values of the common headers.
SELECT ts, duration, user_id, status, size, ip, proto, method, host, uri, cfip, cfcountry, ua, referrer,
       origin, request_id, req_headers, resp_headers
FROM request_rows
