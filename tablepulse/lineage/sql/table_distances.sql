-- The fewest edges from each table to each that it reaches, by breadth-first search.
-- uses: table_edges
WITH RECURSIVE levels (origin, hops, frontier, seen) AS (
    SELECT source, 1, list(target), list(target) FROM table_edges GROUP BY source
    UNION ALL
    SELECT origin, hops + 1, list(DISTINCT target), seen || list(DISTINCT target)
    FROM (SELECT *, unnest(frontier) AS source FROM levels) JOIN table_edges USING (source)
    WHERE NOT list_contains(seen, target)
    GROUP BY origin, hops, seen
)
SELECT origin, unnest(frontier) AS reached, hops FROM levels
