-- The warehouse's access log as common access rows.
-- uses: history_objects
SELECT * EXCLUDE (column_names) FROM history_objects
