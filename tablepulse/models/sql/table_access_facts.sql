-- Accesses of finished queries to real tables.
-- uses: tracked_accesses
SELECT query_id, create_time::DATE AS query_date, create_time, logged_at, usr, source,
       catalog_name, schema_name, table_name, is_output, physical_bytes, physical_rows
FROM completed_queries JOIN tracked_accesses USING (query_id)
WHERE query_state = 'FINISHED'
