-- Each team's twenty most queried tables.
-- uses: team_table_use
SELECT cost_center, catalog_name, schema_name, table_name, queries AS total_queries,
       logins AS team_members_querying, latest AS last_team_access,
       row_number() OVER (
           PARTITION BY cost_center ORDER BY queries DESC, catalog_name, schema_name, table_name
       ) AS rank_within_team
FROM team_table_use
QUALIFY rank_within_team <= 20
