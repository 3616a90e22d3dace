-- Each table's use per month, silent months included.
-- uses: table_access_facts
WITH used AS (
    SELECT catalog_name, schema_name, table_name,
           date_trunc('month', query_date)::DATE AS month_start,
           count(DISTINCT query_id) AS queries, count(DISTINCT lower(usr)) AS users
    FROM table_access_facts GROUP BY ALL
), calendar AS (
    SELECT catalog_name, schema_name, table_name, unnest(generate_series(
               min(month_start), (SELECT max(month_start) FROM used), INTERVAL 1 MONTH
           ))::DATE AS month_start
    FROM used GROUP BY catalog_name, schema_name, table_name
)
SELECT catalog_name, schema_name, table_name, month_start, coalesce(queries, 0) AS query_count,
       coalesce(users, 0) AS unique_users,
       lag(query_count) OVER (
           PARTITION BY catalog_name, schema_name, table_name ORDER BY month_start
       ) AS previous_count,
       (query_count - previous_count) / nullif(previous_count, 0) AS growth
FROM calendar LEFT JOIN used USING (catalog_name, schema_name, table_name, month_start)
