-- The time from the latest write to each read.
-- uses: table_access_facts
WITH ages AS (
    SELECT r.*, date_diff('microsecond', w.create_time, r.create_time) / 3.6e9 AS hours
    FROM (
        SELECT DISTINCT query_id, create_time, catalog_name, schema_name, table_name
        FROM table_access_facts WHERE NOT is_output
    ) r
    ASOF LEFT JOIN (FROM table_access_facts WHERE is_output) w
      ON r.catalog_name = w.catalog_name AND r.schema_name = w.schema_name
     AND r.table_name = w.table_name AND r.create_time > w.create_time
)
SELECT catalog_name, schema_name, table_name, count(*) AS read_queries, count(hours) AS aged_reads,
       count(*) FILTER (hours > 168) AS reads_over_7d,
       avg(hours) AS avg_age_hours, max(hours) AS max_age_hours
FROM ages GROUP BY ALL
