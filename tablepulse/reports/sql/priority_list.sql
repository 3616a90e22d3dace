-- Active tables with a whole-number score.
-- uses: table_usage_backfill
SELECT catalog_name, schema_name, table_name, total_query_count, unique_users,
       days_since_last_access, usage_status, dbt_owner,
       total_query_count * unique_users // greatest(days_since_last_access, 1) AS priority_score
FROM table_usage_backfill WHERE days_since_last_access <= 30
