-- What each run of the table usage model measures, by its date and the days it looks back.
-- uses: table_access_facts
SELECT run_date, days, catalog_name, schema_name, table_name,
       min(query_date) AS first_accessed, max(query_date) AS last_accessed,
       count(DISTINCT query_id) AS total_query_count, count(DISTINCT usr) AS unique_users,
       count(*) FILTER (is_output) AS write_count, count(*) FILTER (NOT is_output) AS read_count,
       coalesce(sum(physical_bytes), 0)::BIGINT AS total_bytes_scanned,
       coalesce(sum(physical_rows), 0)::BIGINT AS total_rows_scanned
FROM (
    VALUES (DATE '2025-06-17', 180), (DATE '2025-06-24', 7),
           (DATE '2025-07-01', 7), (DATE '2025-07-01', 180)
) AS runs (run_date, days)
JOIN table_access_facts
  ON logged_at < run_date + INTERVAL 6 HOUR AND create_time >= run_date - days + INTERVAL 6 HOUR
GROUP BY ALL
