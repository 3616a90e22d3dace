-- Access counts over the whole log, each query once.
-- uses: single_queries, tracked_accesses
SELECT catalog_name, schema_name, table_name, user_email, coalesce(source, '<unknown>') AS source,
       min(create_time)::DATE AS first_accessed, max(create_time)::DATE AS last_accessed,
       max(create_time) AS last_accessed_ts, count(DISTINCT query_id) AS query_count,
       count(*) FILTER (is_output) AS write_count, count(*) FILTER (NOT is_output) AS read_count,
       coalesce(sum(physical_bytes), 0)::BIGINT AS bytes_scanned,
       coalesce(sum(physical_rows), 0)::BIGINT AS rows_scanned
FROM single_queries JOIN tracked_accesses USING (query_id)
WHERE query_state = 'FINISHED'
GROUP BY ALL
