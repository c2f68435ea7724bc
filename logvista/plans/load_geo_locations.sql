-- First loaded location row per place and locale.
SELECT * FROM locations_first
