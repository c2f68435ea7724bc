-- Blocklist ranges that can never match or never expire, one row per reason.
SELECT range_id, 'bad_length' AS reason FROM blocklist
WHERE octet_length(rangestart) NOT IN (4, 16) OR octet_length(rangeend) NOT IN (4, 16)
UNION ALL
SELECT range_id, 'length_mismatch' FROM blocklist WHERE octet_length(rangestart) <> octet_length(rangeend)
UNION ALL
SELECT range_id, 'start_after_end' FROM blocklist
WHERE octet_length(rangestart) = octet_length(rangeend) AND rangestart > rangeend
UNION ALL
SELECT range_id, 'no_expiry' FROM blocklist WHERE expiry IS NULL
