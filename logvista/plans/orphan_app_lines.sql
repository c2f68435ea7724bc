-- App lines naming a request id that no request carries.
SELECT a.ts, a.apppath, a.appversion, a.request_id, a.message, a.logseq
FROM app_rows a
WHERE a.request_id <> '' AND NOT EXISTS (SELECT 1 FROM request_rows r WHERE r.request_id = a.request_id)
