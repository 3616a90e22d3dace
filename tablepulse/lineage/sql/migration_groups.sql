-- Each table with the first of the tables that edges tie it to in any direction.
-- uses: table_uses, table_edges
WITH RECURSIVE links AS (
    SELECT unnest([source, target]) AS node, unnest([target, source]) AS neighbor FROM table_edges
), members (node, first) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM table_uses
    UNION ALL
    SELECT neighbor, min(changed.first)
    FROM members changed
    JOIN links USING (node)
    JOIN recurring.members known ON known.node = neighbor
    WHERE changed.first < known.first
    GROUP BY neighbor
), totals AS (
    SELECT first, count(DISTINCT node) AS group_size, count(DISTINCT query_id) AS group_queries
    FROM members JOIN table_uses USING (node) GROUP BY first
)
SELECT node.*, first.catalog_name AS group_catalog, first.schema_name AS group_schema,
       first.table_name AS group_table, group_size, group_queries
FROM members JOIN totals USING (first)
