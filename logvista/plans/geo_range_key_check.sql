-- Range starts held by more than one parsed block.
SELECT network_start, count(*) AS copies FROM geo_ranges GROUP BY network_start HAVING count(*) > 1
