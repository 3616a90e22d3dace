-- Each linked table with its unit of mutual dependence, and that unit's stage.
-- uses: table_edges, table_distances
WITH RECURSIVE mutual AS (
    SELECT a.origin AS node, a.reached
    FROM table_distances a JOIN table_distances b ON a.origin = b.reached AND a.reached = b.origin
), members AS (
    SELECT node, coalesce(min(reached), node) AS unit, count(*) AS unit_size
    FROM (SELECT DISTINCT unnest([source, target]) AS node FROM table_edges)
    LEFT JOIN mutual USING (node)
    GROUP BY node
), steps AS (
    SELECT s.unit, t.unit AS next_unit
    FROM table_edges JOIN members s ON s.node = source JOIN members t ON t.node = target
    WHERE s.unit <> t.unit
), walks (unit, stage) AS (
    SELECT unit, 1 FROM members
    UNION
    SELECT next_unit, stage + 1 FROM walks JOIN steps USING (unit)
)
SELECT node.*, unit.catalog_name AS unit_catalog, unit.schema_name AS unit_schema,
       unit.table_name AS unit_table, unit_size, stage
FROM members JOIN (SELECT unit, max(stage) AS stage FROM walks GROUP BY unit) USING (unit)
