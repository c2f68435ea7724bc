-- Requests whose address lies in any 4-byte blocklist range, expiry ignored, each once.
SELECT r.ts, r.host, r.remote_addr, r.uri, r.ip, r.ip_num
FROM request_bytes r
WHERE EXISTS (SELECT 1 FROM blocklist_v4 b WHERE b.rangestart <= r.ip_bytes AND r.ip_bytes <= b.rangeend)
