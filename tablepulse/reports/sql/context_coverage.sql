-- The share of each team's queries within each tier.
-- uses: table_access_facts, identity_resolution, ranked_tables
WITH needs AS (
    SELECT query_id, cost_center, max(coalesce(tier, 4)) AS needed_tier
    FROM table_access_facts
    JOIN identity_resolution ON user_email = lower(usr)
    LEFT JOIN (FROM ranked_tables WHERE state = 'backfill')
      USING (catalog_name, schema_name, table_name)
    WHERE NOT is_output AND user_type = 'human'
    GROUP BY ALL
)
SELECT DISTINCT cost_center, needed_tier,
       count(*) OVER (PARTITION BY cost_center, needed_tier) AS query_count,
       cume_dist() OVER (PARTITION BY cost_center ORDER BY needed_tier) AS covered_share
FROM needs
