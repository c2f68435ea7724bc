-- Rows stored for each log kind after ingesting every captured message.
SELECT 'access' AS log, count(*) AS rows FROM requests
UNION ALL SELECT 'app', count(*) FROM app_rows
UNION ALL SELECT 'system', count(*) FROM sys_rows
