SELECT min(kafka_ts) AS first_arrival, count(*) AS copies, first(ts) AS ts, first(duration) AS duration, first(user_id) AS user_id,
       first(status) AS status, first(size) AS size, first(remote_addr) AS remote_addr, first(proto) AS proto, first(method) AS method,
       first(host) AS host, first(uri) AS uri, first(req_headers) AS req_headers, first(resp_headers) AS resp_headers
FROM requests
GROUP BY j
