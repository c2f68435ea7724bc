-- App messages whose payload is not a JSON object or whose time is unusable.
SELECT source, topic, kafka_partition, kafka_offset, value,
       CASE WHEN j IS NULL THEN 'not_json' ELSE 'bad_time' END AS reason
FROM app_rows
WHERE j IS NULL OR NOT time_ok
