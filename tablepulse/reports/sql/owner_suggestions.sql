-- A team and contact for each table without an owner.
-- uses: table_usage_backfill, user_access_backfill, team_table_use
WITH members AS (
    SELECT cost_center, catalog_name, schema_name, table_name, user_email,
           sum(write_count) AS own_writes, sum(query_count) AS own_queries
    FROM user_access_backfill WHERE user_type = 'human' GROUP BY ALL
)
SELECT DISTINCT ON (1, 2, 3)
       catalog_name, schema_name, table_name, cost_center AS suggested_team,
       user_email AS suggested_contact,
       CASE WHEN writes > 0 THEN 'writes' WHEN writes = 0 THEN 'queries' ELSE 'none' END AS basis,
       coalesce(writes, 0) AS team_writes, coalesce(queries, 0) AS team_queries
FROM table_usage_backfill
LEFT JOIN team_table_use USING (catalog_name, schema_name, table_name)
LEFT JOIN members USING (catalog_name, schema_name, table_name, cost_center)
WHERE table_exists AND nullif(dbt_owner, '') IS NULL
ORDER BY 1, 2, 3, writes DESC, queries DESC, cost_center, own_writes DESC, own_queries DESC, 5
