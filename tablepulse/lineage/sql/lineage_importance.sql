-- Each table's share of the queries, passed on to its sources twenty times.
-- uses: table_uses, table_edges
WITH RECURSIVE shares AS (
    SELECT node, count(DISTINCT query_id) / sum(count(DISTINCT query_id)) OVER () AS base_share
    FROM table_uses GROUP BY node
), flows AS (
    SELECT target AS giver, source AS taker,
           query_count / sum(query_count) OVER (PARTITION BY target) AS part
    FROM table_edges
    UNION ALL
    SELECT node, node, 0 FROM shares
), states (step, node, importance) AS (
    SELECT 0, node, base_share FROM shares
    UNION ALL
    SELECT step + 1, node,
           0.15 * base_share + 0.85 * (passed + base_share * (1 - sum(passed) OVER ()))
    FROM (
        SELECT step, taker, sum(importance * part) AS passed
        FROM states JOIN flows ON giver = node GROUP BY ALL
    ) JOIN shares ON node = taker
    WHERE step < 20
)
SELECT node.catalog_name, node.schema_name, node.table_name, base_share, importance
FROM states JOIN shares USING (node) WHERE step = 20
