-- How the queries on each live table fare.
-- uses: top_tables, single_queries
SELECT catalog_name, schema_name, table_name, priority_score, count(*) AS query_count,
       count(*) FILTER (query_state = 'FAILED') AS failed_count,
       avg((query_state = 'FAILED')::INT) AS failure_rate,
       quantile_disc(wall_time_ms, 0.5) AS p50_wall_ms,
       quantile_disc(wall_time_ms, 0.95) AS p95_wall_ms,
       avg(queued_time_ms) AS avg_queued_ms, max(peak_user_memory_bytes) AS max_mem_bytes
FROM (SELECT DISTINCT query_id, catalog_name, schema_name, table_name FROM query_tables)
JOIN single_queries USING (query_id)
JOIN top_tables USING (catalog_name, schema_name, table_name)
GROUP BY ALL
