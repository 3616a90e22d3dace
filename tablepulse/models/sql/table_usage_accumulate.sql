-- Growing totals equal one pass over all that the runs could see.
-- uses: table_access_facts
SELECT catalog_name, schema_name, table_name,
       min(query_date) AS first_accessed, max(query_date) AS last_accessed,
       count(DISTINCT query_id) AS total_query_count, count(DISTINCT usr) AS unique_users,
       count(*) FILTER (is_output) AS write_count, count(*) FILTER (NOT is_output) AS read_count,
       coalesce(sum(physical_bytes), 0)::BIGINT AS total_bytes_scanned,
       coalesce(sum(physical_rows), 0)::BIGINT AS total_rows_scanned
FROM table_access_facts
WHERE create_time >= '2024-12-19 06:00' AND logged_at < '2025-07-01 06:00'
GROUP BY ALL
