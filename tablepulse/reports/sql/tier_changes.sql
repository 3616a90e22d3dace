-- Tables whose tier changed over two weeks.
-- uses: ranked_tables
SELECT catalog_name, schema_name, table_name, o.tier AS old_tier, n.tier AS new_tier,
       o.priority_score AS old_score, n.priority_score AS new_score,
       CASE WHEN o.tier IS NULL THEN 'entered' WHEN n.tier IS NULL THEN 'left'
            WHEN n.tier < o.tier THEN 'promoted' ELSE 'demoted' END AS movement
FROM (FROM ranked_tables WHERE state = 'earlier') o
FULL JOIN (FROM ranked_tables WHERE state = 'backfill') n
  USING (catalog_name, schema_name, table_name)
WHERE o.tier IS DISTINCT FROM n.tier
