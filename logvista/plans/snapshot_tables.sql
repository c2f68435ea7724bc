-- Manifest of a full copy of the notes taken as of 2024-03-20 00:00:00 UTC.
SELECT 'notes' AS table_name, '2024-03-20_00-00-00' AS snapshot_id, count(*) AS rows FROM notes
