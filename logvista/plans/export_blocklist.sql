-- Unexpired blocklist ranges in export order.
SELECT range_id, rangestart, rangeend, expiry, reason, added_at
FROM blocklist
WHERE expiry IS NOT NULL AND expiry >= TIMESTAMPTZ '2024-03-20 00:00:00+00'
ORDER BY octet_length(rangestart), rangestart, range_id
