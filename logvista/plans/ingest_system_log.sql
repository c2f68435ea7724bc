-- Typed system log rows, one per message.
SELECT host, pid, tid, ts, name, target, level, module_path, file, line, fields, span_id FROM sys_rows
