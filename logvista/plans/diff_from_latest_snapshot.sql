-- Rows added to and removed from the notes since the latest base snapshot.
SELECT 'added' AS change, (SELECT max(snapshot_id) FROM note_snapshots) AS base_snapshot_id, *
FROM (SELECT note_id, parent_note_id, title, note_type, mime, content, is_protected, is_deleted, date_modified
      FROM notes
      EXCEPT ALL
      SELECT note_id, parent_note_id, title, note_type, mime, content, is_protected, is_deleted, date_modified
      FROM note_snapshots WHERE snapshot_id = (SELECT max(snapshot_id) FROM note_snapshots))
UNION ALL
SELECT 'removed', (SELECT max(snapshot_id) FROM note_snapshots), *
FROM (SELECT note_id, parent_note_id, title, note_type, mime, content, is_protected, is_deleted, date_modified
      FROM note_snapshots WHERE snapshot_id = (SELECT max(snapshot_id) FROM note_snapshots)
      EXCEPT ALL
      SELECT note_id, parent_note_id, title, note_type, mime, content, is_protected, is_deleted, date_modified
      FROM notes)
