-- The short clean-up list.
-- uses: table_usage_backfill
SELECT catalog_name, schema_name, table_name, days_since_last_access, dbt_owner
FROM table_usage_backfill WHERE table_exists AND days_since_last_access > 90
