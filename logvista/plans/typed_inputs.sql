-- Typed rows of the input tables, stated directly in SQL (DuckDB).
-- Shared by every reference query: each one is this WITH list, optionally continued by
-- its own ', name AS (...)' items, followed by its own SELECT.
WITH
access_msg_lines AS (
    SELECT source, topic, kafka_partition, kafka_offset, kafka_ts, value,
           unnest(generate_series(1, len(string_split(value, chr(10))))) AS line_no
    FROM access_raw
),
access_lines AS (
    SELECT source, topic, kafka_partition, kafka_offset, kafka_ts,
           CAST(line_no AS INTEGER) AS line_no,
           string_split(value, chr(10))[line_no] AS line
    FROM access_msg_lines
),
access_objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
    FROM access_lines
    WHERE line <> ''
),
access_json AS (
    SELECT source, topic, kafka_partition, kafka_offset, kafka_ts, line_no, line AS j
    FROM access_objects
    WHERE is_object AND json_extract_string(line, '$.msg') = 'handled request'
        AND json_type(line, '$.msg') = 'VARCHAR'
),
requests AS (
    SELECT source, topic, kafka_partition, kafka_offset, kafka_ts, line_no, j,
        TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(
            CASE WHEN json_type(j, '$.ts') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN CAST(trunc(CAST(json_extract(j, '$.ts') AS DOUBLE) * 1000) AS BIGINT) * 1000
                 ELSE 0 END) AS ts,
        coalesce(CASE WHEN json_type(j, '$.duration') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      THEN CAST(json_extract(j, '$.duration') AS DOUBLE) END, 0) AS duration,
        coalesce(CASE json_type(j, '$.user_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.user_id')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.user_id') AS VARCHAR) END, '') AS user_id,
        coalesce(CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract(j, '$.status') AS INTEGER) END, 0) AS status,
        coalesce(CASE WHEN json_type(j, '$.size') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract(j, '$.size') AS BIGINT) END, 0) AS size,
        coalesce(json_extract_string(j, '$.request.remote_addr'), '') AS remote_addr,
        coalesce(json_extract_string(j, '$.request.proto'), '') AS proto,
        coalesce(json_extract_string(j, '$.request.method'), '') AS method,
        coalesce(json_extract_string(j, '$.request.host'), '') AS host,
        coalesce(json_extract_string(j, '$.request.uri'), '') AS uri,
        coalesce(list_transform(
            list_zip(json_keys(j, '$.request.headers'), json_extract(j, '$.request.headers.*')),
            lambda kv: {'name': kv[1],
                        'values': CASE WHEN json_type(kv[2]) = 'ARRAY'
                                        AND coalesce(list_bool_and(list_transform(json_extract(kv[2], '$[*]'),
                                                                                  lambda x: json_type(x) = 'VARCHAR')), true)
                                       THEN CAST(json_extract_string(kv[2], '$[*]') AS VARCHAR[])
                                       ELSE CAST([] AS VARCHAR[]) END}),
            CAST([] AS STRUCT(name VARCHAR, "values" VARCHAR[])[])) AS req_headers,
        coalesce(list_transform(
            list_zip(json_keys(j, '$.resp_headers'), json_extract(j, '$.resp_headers.*')),
            lambda kv: {'name': kv[1],
                        'values': CASE WHEN json_type(kv[2]) = 'ARRAY'
                                        AND coalesce(list_bool_and(list_transform(json_extract(kv[2], '$[*]'),
                                                                                  lambda x: json_type(x) = 'VARCHAR')), true)
                                       THEN CAST(json_extract_string(kv[2], '$[*]') AS VARCHAR[])
                                       ELSE CAST([] AS VARCHAR[]) END}),
            CAST([] AS STRUCT(name VARCHAR, "values" VARCHAR[])[])) AS resp_headers,
        coalesce(json_extract_string(j, '$.request.headers."Cf-Connecting-Ip"[0]'), '') AS cfip,
        coalesce(json_extract_string(j, '$.request.headers."Cf-Ipcountry"[0]'), '') AS cfcountry,
        coalesce(json_extract_string(j, '$.request.headers."User-Agent"[0]'), '') AS ua,
        coalesce(json_extract_string(j, '$.request.headers."Referer"[0]'), '') AS referrer,
        coalesce(json_extract_string(j, '$.request.headers."Origin"[0]'), '') AS origin,
        coalesce(json_extract_string(j, '$.resp_headers."X-Request-Id"[0]'), '') AS request_id
    FROM access_json
),
request_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
                  AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) <= 255
                  AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
                  AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) <= 255
                  AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
             THEN TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216
                  + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                  + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256
                  + TRY_CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
    FROM (SELECT *, split_part(remote_addr, ':', 1) AS ip FROM requests)
),
app_json AS (
    SELECT source, topic, kafka_partition, kafka_offset, kafka_ts, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
    FROM applog_raw
),
app_parts AS (
    SELECT *,
        coalesce(json_type(j, '$.time') = 'ARRAY' AND json_array_length(j, '$.time') = 4
                 AND json_type(j, '$.time[0]') IN ('BIGINT', 'UBIGINT')
                 AND json_type(j, '$.time[1]') IN ('BIGINT', 'UBIGINT')
                 AND json_type(j, '$.time[2]') IN ('BIGINT', 'UBIGINT')
                 AND json_type(j, '$.time[3]') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract(j, '$.time[0]') AS BIGINT) BETWEEN 1970 AND 9999, false) AS time_ok
    FROM app_json
),
app_rows AS (
    SELECT source, topic, kafka_partition, kafka_offset, kafka_ts, value, j, time_ok,
        TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(CASE WHEN time_ok THEN
            (date_diff('day', DATE '1970-01-01',
                       make_date(CAST(json_extract(j, '$.time[0]') AS INTEGER), 1, 1))
             + CAST(json_extract(j, '$.time[1]') AS BIGINT) - 1) * 86400000
            + CAST(json_extract(j, '$.time[2]') AS BIGINT) * 1000
            + (CAST(json_extract(j, '$.time[3]') AS BIGINT)
               - CAST(json_extract(j, '$.time[3]') AS BIGINT) % 1000000) // 1000000
            ELSE 0 END) AS ts,
        coalesce(CASE json_type(j, '$.app.path') WHEN 'VARCHAR' THEN json_extract_string(j, '$.app.path')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.app.path') AS VARCHAR) END, '') AS apppath,
        coalesce(CASE json_type(j, '$.app.version') WHEN 'VARCHAR' THEN json_extract_string(j, '$.app.version')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.app.version') AS VARCHAR) END, '') AS appversion,
        coalesce(CASE json_type(j, '$.request_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.request_id')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.request_id') AS VARCHAR) END, '') AS request_id,
        coalesce(CASE json_type(j, '$.message') WHEN 'VARCHAR' THEN json_extract_string(j, '$.message')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.message') AS VARCHAR) END, '') AS message,
        coalesce(CASE WHEN json_type(j, '$.logseq') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract(j, '$.logseq') AS BIGINT) END, 0) AS logseq
    FROM app_parts
),
sys_json AS (
    SELECT source, topic, kafka_partition, kafka_offset, kafka_ts, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
    FROM syslog_raw
),
sys_rows AS (
    SELECT source, topic, kafka_partition, kafka_offset,
        coalesce(CASE json_type(j, '$.host') WHEN 'VARCHAR' THEN json_extract_string(j, '$.host')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.host') AS VARCHAR) END, '') AS host,
        coalesce(CASE WHEN json_type(j, '$.pid') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract(j, '$.pid') AS INTEGER) END, 0) AS pid,
        coalesce(CASE json_type(j, '$.tid') WHEN 'VARCHAR' THEN json_extract_string(j, '$.tid')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.tid') AS VARCHAR) END, '') AS tid,
        TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(
            CASE WHEN json_type(j, '$.ts') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN CAST(trunc(CAST(json_extract(j, '$.ts') AS DOUBLE) * 1000000) AS BIGINT)
                 ELSE 0 END) AS ts,
        coalesce(CASE json_type(j, '$.name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.name')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.name') AS VARCHAR) END, '') AS name,
        coalesce(CASE json_type(j, '$.target') WHEN 'VARCHAR' THEN json_extract_string(j, '$.target')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.target') AS VARCHAR) END, '') AS target,
        coalesce(CASE json_type(j, '$.level') WHEN 'VARCHAR' THEN json_extract_string(j, '$.level')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.level') AS VARCHAR) END, '') AS level,
        coalesce(CASE json_type(j, '$.module_path') WHEN 'VARCHAR' THEN json_extract_string(j, '$.module_path')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.module_path') AS VARCHAR) END, '') AS module_path,
        coalesce(CASE json_type(j, '$.file') WHEN 'VARCHAR' THEN json_extract_string(j, '$.file')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.file') AS VARCHAR) END, '') AS file,
        coalesce(CASE WHEN json_type(j, '$.line') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract(j, '$.line') AS INTEGER) END, 0) AS line,
        coalesce(CASE WHEN json_type(j, '$.fields') = 'OBJECT' THEN map_from_entries(list_transform(
                     list_zip(json_keys(j, '$.fields'), json_extract(j, '$.fields.*')),
                     lambda kv: {'k': kv[1], 'v': CASE json_type(kv[2]) WHEN 'VARCHAR' THEN json_extract_string(kv[2], '$')
                                                  WHEN 'NULL' THEN NULL ELSE CAST(kv[2] AS VARCHAR) END})) END,
                 MAP {}::MAP(VARCHAR, VARCHAR)) AS fields,
        coalesce(CASE json_type(j, '$.span_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.span_id')
                      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.span_id') AS VARCHAR) END, '') AS span_id
    FROM sys_json
),
blocks_parsed AS (
    SELECT *,
        CASE WHEN addr IS NOT NULL AND plen <= 32 THEN plen END AS prefix_len,
        CASE WHEN addr IS NOT NULL AND plen <= 32
             THEN addr - addr % (CAST(1 AS BIGINT) << (32 - plen)) END AS network_start,
        CASE WHEN addr IS NOT NULL AND plen <= 32
             THEN addr - addr % (CAST(1 AS BIGINT) << (32 - plen)) + (CAST(1 AS BIGINT) << (32 - plen)) - 1
        END AS network_end
    FROM (
        SELECT *,
            TRY_CAST(split_part(network, '/', 2) AS INTEGER) AS plen,
            CASE WHEN regexp_full_match(network, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+/[0-9]+')
                      AND TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) <= 255
                      AND TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) <= 255
                      AND TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) <= 255
                      AND TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) <= 255
                 THEN TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216
                      + TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536
                      + TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256
                      + TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) END AS addr
        FROM geo_blocks
    )
),
geo_prefixes AS (
    SELECT network, prefix_len, network_start, network_end,
           coalesce(geoname_id, 0) AS geoname_id,
           coalesce(registered_country_geoname_id, 0) AS registered_country_geoname_id,
           coalesce(represented_country_geoname_id, 0) AS represented_country_geoname_id,
           is_anonymous_proxy, is_satellite_provider,
           coalesce(postal_code, '') AS postal_code,
           coalesce(latitude, CAST(0 AS FLOAT)) AS latitude,
           coalesce(longitude, CAST(0 AS FLOAT)) AS longitude,
           coalesce(accuracy_radius, 0) AS accuracy_radius, line_no
    FROM blocks_parsed
    WHERE prefix_len IS NOT NULL
),
geo_ranges AS (
    SELECT network, network_start, network_end,
           coalesce(geoname_id, 0) AS geoname_id,
           coalesce(latitude, CAST(0 AS FLOAT)) AS latitude,
           coalesce(longitude, CAST(0 AS FLOAT)) AS longitude,
           coalesce(accuracy_radius, 0) AS accuracy_radius, line_no
    FROM blocks_parsed
    WHERE prefix_len IS NOT NULL
),
floor_starts AS (
    SELECT network_start, network_end, geoname_id
    FROM geo_ranges
    QUALIFY row_number() OVER (PARTITION BY network_start ORDER BY line_no) = 1
),
floor_lookup AS (
    SELECT r.source, r.topic, r.kafka_partition, r.kafka_offset, r.line_no,
           CASE WHEN f.network_end >= r.ip_num THEN f.geoname_id END AS floor_id
    FROM request_rows r ASOF LEFT JOIN floor_starts f ON r.ip_num >= f.network_start
),
prefix_lookup AS (
    SELECT r.source, r.topic, r.kafka_partition, r.kafka_offset, r.line_no,
           p.network_start IS NOT NULL AS matched,
           p.geoname_id, p.registered_country_geoname_id, p.represented_country_geoname_id,
           p.is_anonymous_proxy, p.is_satellite_provider, p.postal_code, p.latitude, p.longitude,
           p.accuracy_radius
    FROM request_rows r
    LEFT JOIN geo_prefixes p ON r.ip_num BETWEEN p.network_start AND p.network_end
    QUALIFY row_number() OVER (PARTITION BY r.source, r.topic, r.kafka_partition, r.kafka_offset, r.line_no
                               ORDER BY p.prefix_len DESC NULLS LAST, p.line_no) = 1
),
locations_first AS (
    SELECT geoname_id, locale_code, continent_code, continent_name, country_iso_code, country_name,
           subdivision_1_iso_code, subdivision_1_name, subdivision_2_iso_code, subdivision_2_name,
           city_name, metro_code, time_zone, is_in_european_union = 1 AS is_in_european_union
    FROM geo_locations
    QUALIFY row_number() OVER (PARTITION BY geoname_id, locale_code ORDER BY line_no) = 1
),
blocklist_v4 AS (
    SELECT * FROM blocklist WHERE octet_length(rangestart) = 4 AND octet_length(rangeend) = 4
),
request_bytes AS (
    SELECT *, CASE WHEN ip_num IS NOT NULL THEN unhex(lpad(hex(ip_num), 8, '0')) END AS ip_bytes
    FROM request_rows
)
