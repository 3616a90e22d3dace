-- Existing tables idle for over 90 days.
-- uses: table_usage_incremental
SELECT catalog_name, schema_name, table_name, usage_status, days_since_last_access, last_accessed,
       total_query_count, unique_users, is_dbt_model, dbt_owner, dbt_path, table_exists, removed_at
FROM table_usage_incremental WHERE table_exists AND days_since_last_access > 90
