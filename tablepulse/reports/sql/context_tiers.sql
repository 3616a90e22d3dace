-- A rank and tier for every tracked table, or why it has none.
-- uses: table_usage_incremental, ranked_tables
SELECT catalog_name, schema_name, table_name, coalesce('Tier ' || tier, 'Excluded') AS tier,
       place AS priority_rank,
       CASE WHEN u.days_since_last_access > 90 THEN u.usage_status
            WHEN NOT u.table_exists THEN 'missing' END AS exclusion_reason
FROM table_usage_incremental u
LEFT JOIN (FROM ranked_tables WHERE state = 'weekly') USING (catalog_name, schema_name, table_name)
