-- Each team's live tables, ranked by its own use.
-- uses: team_table_use, ranked_tables
SELECT cost_center, catalog_name, schema_name, table_name,
       queries * logins / greatest(DATE '2025-07-01' - latest, 1) AS team_score,
       row_number() OVER (
           PARTITION BY cost_center ORDER BY team_score DESC, catalog_name, schema_name, table_name
       ) AS team_rank,
       1 + (team_rank > 50)::INT + (team_rank > 200)::INT AS team_tier, tier AS global_tier
FROM team_table_use JOIN ranked_tables USING (catalog_name, schema_name, table_name)
WHERE state = 'backfill'
