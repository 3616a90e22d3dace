-- The fifty active tables with the most queries.
-- uses: table_usage_backfill
SELECT catalog_name, schema_name, table_name, total_query_count, unique_users
FROM table_usage_backfill WHERE days_since_last_access <= 30
ORDER BY total_query_count DESC, catalog_name, schema_name, table_name
LIMIT 50
