, addressed AS (
    SELECT ts, status, ip_num AS own, cfip, CASE WHEN cfip <> '' THEN cfip ELSE ip END AS client
    FROM request_rows
),
client_rows AS (
    SELECT *, CASE WHEN regexp_full_match(client, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
            AND TRY_CAST(split_part(client, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(client, '.', 2) AS BIGINT) <= 255
            AND TRY_CAST(split_part(client, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(client, '.', 4) AS BIGINT) <= 255
        THEN TRY_CAST(split_part(client, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(client, '.', 2) AS BIGINT) * 65536
            + TRY_CAST(split_part(client, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(client, '.', 4) AS BIGINT) END AS num
    FROM addressed
),
counted AS (
    SELECT num, ts, count(*) OVER (PARTITION BY num ORDER BY ts
                                   RANGE BETWEEN INTERVAL '86399.999999 seconds' PRECEDING AND CURRENT ROW) AS n
    FROM client_rows
    WHERE status BETWEEN 400 AND 499 AND num IS NOT NULL
),
proposed AS (SELECT num, max(n) AS errors, max(ts) AS last_error FROM counted GROUP BY num HAVING max(n) >= 5)
SELECT unhex(lpad(hex(num), 8, '0')) AS rangestart, unhex(lpad(hex(num), 8, '0')) AS rangeend, errors, last_error
FROM proposed
WHERE num NOT IN (SELECT own FROM client_rows WHERE cfip <> '' AND own IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM blocklist_v4 b WHERE b.expiry >= TIMESTAMP '2024-03-20 00:00:00'
                    AND hex(b.rangestart) <= lpad(hex(num), 8, '0') AND lpad(hex(num), 8, '0') <= hex(b.rangeend))
