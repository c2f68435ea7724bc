-- Place and locale pairs on more than one location row.
SELECT geoname_id, locale_code, count(*) AS copies, min(line_no) AS first_line
FROM geo_locations GROUP BY geoname_id, locale_code HAVING count(*) > 1
