-- Inclusive numeric ranges of the blocks whose network parses.
SELECT * FROM geo_ranges
