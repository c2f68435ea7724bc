, in_force AS (
    SELECT octet_length(rangestart) AS size, hex(rangestart) AS lo, hex(rangeend) AS hi, expiry
    FROM blocklist
    WHERE expiry >= TIMESTAMP '2024-03-20 00:00:00' AND octet_length(rangestart) IN (4, 16)
        AND octet_length(rangestart) = octet_length(rangeend) AND hex(rangestart) <= hex(rangeend)
),
bounded AS (
    -- The address after a range: its last digit below F is raised, and all behind it start anew.
    SELECT *, CASE WHEN rtrim(hi, 'F') = '' THEN 'G' ELSE
        left(rtrim(hi, 'F'), length(rtrim(hi, 'F')) - 1) || translate(right(rtrim(hi, 'F'), 1), '0123456789ABCDE', '123456789ABCDEF')
        || repeat('0', length(hi) - length(rtrim(hi, 'F'))) END AS following
    FROM in_force
),
opened AS (
    SELECT *, CASE WHEN lo <= max(following) OVER (PARTITION BY size ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              THEN 0 ELSE 1 END AS opens
    FROM bounded
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY size ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS part FROM opened)
SELECT unhex(min(lo)) AS rangestart, unhex(max(hi)) AS rangeend, count(*) AS ranges, min(expiry) AS next_expiry
FROM numbered
GROUP BY size, part
