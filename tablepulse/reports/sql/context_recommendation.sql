-- Live tables with their top users, teams and main client.
-- uses: ranked_tables, user_access_backfill, source_breakdown
WITH audiences AS (
    SELECT catalog_name, schema_name, table_name,
           list({'name': employee_name, 'team': cost_center}
                ORDER BY query_count DESC, user_email NULLS LAST, source)[:3] AS people
    FROM user_access_backfill WHERE user_type = 'human' GROUP BY ALL
)
SELECT catalog_name, schema_name, table_name,
       (20 * weight + days) // (2 * days) / 10 AS priority_score,
       total_query_count, unique_users, read_count, write_count, days_since_last_access,
       [person.name FOR person IN people] AS top_users,
       list_sort([one[1] FOR one IN list_distinct([[person.team] FOR person IN people])]) AS teams,
       source AS primary_source, is_dbt_model, dbt_owner, dbt_path
FROM ranked_tables
LEFT JOIN audiences USING (catalog_name, schema_name, table_name)
JOIN source_breakdown USING (catalog_name, schema_name, table_name)
WHERE state = 'backfill' AND source_rank = 1
