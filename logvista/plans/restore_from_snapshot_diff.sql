-- Base plus patch equals the current notes.
SELECT note_id, parent_note_id, title, note_type, mime, content, is_protected, is_deleted, date_modified
FROM notes
