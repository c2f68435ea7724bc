-- System log lines per UTC month, host and upper-cased level.
SELECT strftime(ts, '%Y%m') AS month, host, upper(level) AS level, count(*) AS lines
FROM sys_rows
GROUP BY ALL
