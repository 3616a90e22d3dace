-- Processor time shared out over tables, per month.
-- uses: table_access_facts, single_queries
WITH weights AS (
    SELECT query_id, catalog_name, schema_name, table_name,
           coalesce(sum(physical_bytes) FILTER (physical_bytes > 0), 0) AS weight
    FROM table_access_facts GROUP BY ALL
), per_query AS (
    SELECT query_id, sum(weight) AS all_weight, count(*) AS width FROM weights GROUP BY ALL
)
SELECT catalog_name, schema_name, table_name, date_trunc('month', create_time)::DATE AS month_start,
       count(*) AS query_count,
       sum(coalesce(cpu_time_ms, 0) * if(all_weight = 0, 1 / width, weight / all_weight))
           AS allocated_cpu_ms
FROM weights JOIN per_query USING (query_id) JOIN single_queries USING (query_id)
GROUP BY ALL
