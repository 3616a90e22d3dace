-- Live tables in three context tiers.
-- uses: ranked_tables
SELECT catalog_name, schema_name, table_name, total_query_count, unique_users, read_count,
       write_count, days_since_last_access, usage_status, is_dbt_model, dbt_owner, dbt_path,
       priority_score,
       ['Tier 1 - Core (always loaded)', 'Tier 2 - Extended (on demand)',
        'Tier 3 - Discovery (name only)'][tier] AS ai_context_tier
FROM ranked_tables WHERE state = 'backfill'
