-- Typed app log rows tagged with the cluster they came from.
SELECT source AS route, ts, apppath, appversion, request_id, message, logseq FROM app_rows
