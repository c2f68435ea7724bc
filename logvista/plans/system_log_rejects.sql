-- System messages that are not JSON objects.
SELECT source, topic, kafka_partition, kafka_offset, value
FROM syslog_raw
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
