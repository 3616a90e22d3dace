-- Each table's queries, last read, last write and freshness over the whole log.
-- uses: table_access_facts
SELECT catalog_name, schema_name, table_name, count(DISTINCT query_id) AS total_query_count,
       max(create_time) AS last_accessed_ts,
       max(create_time) FILTER (NOT is_output) AS last_read_ts,
       max(create_time) FILTER (is_output) AS last_write_ts,
       CASE WHEN max(query_date) >= DATE '2025-07-01' - 30 THEN 'active'
            WHEN max(query_date) >= DATE '2025-07-01' - 90 THEN 'low_usage'
            WHEN max(query_date) >= DATE '2025-07-01' - 180 THEN 'unused'
            ELSE 'stale' END AS usage_status
FROM table_access_facts GROUP BY ALL
