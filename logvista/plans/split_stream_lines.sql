-- One row per non-empty line of each access message.
SELECT topic, kafka_partition, kafka_offset, line_no, line
FROM access_lines
WHERE line <> ''
