-- The recent users of dropped tables.
-- uses: table_usage_incremental, table_access_facts, identity_resolution
SELECT catalog_name, schema_name, table_name, user_email, removed_at, dbt_owner, user_type,
       cost_center, count(DISTINCT query_id) AS query_count, max(create_time) AS last_accessed_ts
FROM table_usage_incremental
JOIN table_access_facts USING (catalog_name, schema_name, table_name)
JOIN identity_resolution ON user_email = lower(usr)
WHERE query_date >= removed_at - 30
GROUP BY ALL
