-- Totals per schema, per catalog and overall.
-- uses: table_usage_backfill
SELECT CASE WHEN catalog_name IS NULL THEN 'all' WHEN schema_name IS NULL THEN 'catalog'
            ELSE 'schema' END AS level,
       catalog_name, schema_name, count(*) AS table_count,
       count(*) FILTER (usage_status = 'active') AS active_tables,
       count(*) FILTER (usage_status = 'low_usage') AS low_usage_tables,
       count(*) FILTER (days_since_last_access > 90) AS idle_tables,
       count(removed_at) AS removed_tables, count(*) FILTER (is_dbt_model) AS dbt_tables,
       count(nullif(dbt_owner, '')) AS owned_tables,
       sum(if(is_dbt_model, total_query_count, 0)) / sum(total_query_count) AS dbt_query_share
FROM table_usage_backfill
GROUP BY ROLLUP (catalog_name, schema_name)
HAVING table_count > 0
