-- Prefix table with all nine typed block attributes.
SELECT * FROM geo_prefixes
