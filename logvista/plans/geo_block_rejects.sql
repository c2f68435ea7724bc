-- City block rows whose network does not parse, as loaded.
SELECT network, geoname_id, registered_country_geoname_id, represented_country_geoname_id,
       is_anonymous_proxy, is_satellite_provider, postal_code, latitude, longitude, accuracy_radius, line_no
FROM blocks_parsed
WHERE prefix_len IS NULL
