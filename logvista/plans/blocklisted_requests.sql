-- Of the ten newest requests, up to two inside a 4-byte blocklist range (expiry ignored).
, newest AS (
    SELECT * FROM request_bytes ORDER BY ts DESC, remote_addr, uri LIMIT 10
)
SELECT ts, duration, user_id, status, size, remote_addr, proto, method, host, uri, req_headers, resp_headers,
       ip_bytes AS ip
FROM newest n
WHERE EXISTS (SELECT 1 FROM blocklist_v4 b WHERE b.rangestart <= n.ip_bytes AND n.ip_bytes <= b.rangeend)
ORDER BY ts DESC, remote_addr, uri
LIMIT 2
