-- How far each table is from one that is consumed.
-- uses: table_uses, table_distances
WITH consumed AS (
    SELECT DISTINCT node FROM table_uses
    WHERE NOT is_output AND create_time >= '2025-04-02 06:00'
      AND login IS DISTINCT FROM '<sep-system-user>'
      AND query_id NOT IN (SELECT query_id FROM table_uses WHERE is_output)
), ways AS (
    SELECT node, 0 AS hops FROM consumed
    UNION
    SELECT origin, hops FROM table_distances JOIN consumed ON reached = node
)
SELECT node.catalog_name, node.schema_name, node.table_name, min(hops) AS hops_to_consumer,
       min(hops) IS NULL AS can_retire, max(create_time) FILTER (is_output) AS last_write_ts
FROM table_uses LEFT JOIN ways USING (node)
GROUP BY node
