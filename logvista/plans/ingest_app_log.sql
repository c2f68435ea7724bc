-- Typed app log rows, one per message.
SELECT ts, apppath, appversion, request_id, message, logseq FROM app_rows
