-- Closed UTC-day segments of the request log, their row counts and whether this run archives them.
, segments AS (
    SELECT strftime(ts, '%Y%m%d') AS segment FROM requests
)
SELECT segment, count(*) AS rows,
       segment NOT IN (SELECT segment FROM archive_manifest WHERE table_name = 'access') AS archived_now
FROM segments
WHERE segment < (SELECT max(segment) FROM segments)
GROUP BY segment
