-- Access lines that are not JSON objects, or objects that are not handled requests.
SELECT topic, kafka_partition, kafka_offset, line_no, line,
       CASE WHEN NOT is_object THEN 'not_json' ELSE 'other_msg' END AS reason
FROM access_objects
WHERE NOT is_object
   OR coalesce(json_type(line, '$.msg') <> 'VARCHAR' OR json_extract_string(line, '$.msg') <> 'handled request', true)
