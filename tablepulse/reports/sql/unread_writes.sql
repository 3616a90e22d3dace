-- Tables written long after their last real read.
-- uses: table_access_facts, single_queries
WITH writes AS (
    SELECT DISTINCT query_id, catalog_name, schema_name, table_name
    FROM table_access_facts WHERE is_output
), real_reads AS (
    SELECT catalog_name, schema_name, table_name, max(create_time) AS last_read_ts
    FROM table_access_facts ANTI JOIN writes USING (query_id, catalog_name, schema_name, table_name)
    WHERE NOT is_output GROUP BY ALL
)
SELECT catalog_name, schema_name, table_name, last_read_ts, max(create_time) AS last_write_ts,
       count(*) AS unread_write_count, coalesce(sum(cpu_time_ms), 0)::BIGINT AS wasted_cpu_ms
FROM writes
JOIN single_queries USING (query_id)
LEFT JOIN real_reads USING (catalog_name, schema_name, table_name)
WHERE last_read_ts IS NULL OR create_time > last_read_ts
GROUP BY ALL
HAVING last_read_ts IS NULL OR last_write_ts > last_read_ts + INTERVAL 720 HOUR
