, snapshot_order AS (
    SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS state FROM (SELECT DISTINCT snapshot_id FROM note_snapshots)
),
note_states AS (
    SELECT o.state, s.snapshot_id, note_id, parent_note_id, title, note_type, mime, content, is_protected, is_deleted, date_modified
    FROM note_snapshots s JOIN snapshot_order o ON s.snapshot_id = o.snapshot_id
    UNION ALL
    SELECT (SELECT count(*) + 1 FROM snapshot_order), NULL, note_id, parent_note_id, title, note_type, mime, content,
           is_protected, is_deleted, date_modified
    FROM notes
),
runs AS (
    -- In a run of equal states, the state grows as fast as the row's number among equal ones.
    SELECT *, state - row_number() OVER (PARTITION BY note_id, parent_note_id, title, note_type, mime, content, is_protected,
                                         is_deleted, date_modified ORDER BY state) AS run
    FROM note_states
),
versions AS (
    SELECT note_id, parent_note_id, title, note_type, mime, content, is_protected, is_deleted, date_modified,
           min(state) AS first_state, max(state) AS last_state
    FROM runs
    GROUP BY note_id, parent_note_id, title, note_type, mime, content, is_protected, is_deleted, date_modified, run
)
SELECT v.note_id, CAST(row_number() OVER (PARTITION BY v.note_id ORDER BY first_state) AS INTEGER) AS version,
       a.snapshot_id AS first_snapshot, b.snapshot_id AS last_snapshot,
       CASE WHEN last_state > (SELECT count(*) FROM snapshot_order) THEN 'current'
            WHEN EXISTS (SELECT 1 FROM note_states n WHERE n.note_id = v.note_id AND n.state = last_state + 1) THEN 'changed'
            ELSE 'removed' END AS ended,
       parent_note_id, title, note_type, mime, content, is_protected, is_deleted, date_modified
FROM versions v LEFT JOIN snapshot_order a ON a.state = first_state LEFT JOIN snapshot_order b ON b.state = last_state
