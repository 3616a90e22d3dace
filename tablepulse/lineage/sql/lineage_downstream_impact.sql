-- How many tables depend on each linked table.
-- uses: table_edges, table_distances
SELECT node.catalog_name, node.schema_name, node.table_name,
       count(*) FILTER (hops = 1) AS direct_count,
       count(*) FILTER (reached <> node) AS downstream_count,
       coalesce(max(hops) FILTER (reached <> node), 0) AS max_depth,
       count(*) FILTER (reached = node) > 0 AS in_cycle
FROM (SELECT DISTINCT unnest([source, target]) AS node FROM table_edges)
LEFT JOIN table_distances ON origin = node
GROUP BY node
