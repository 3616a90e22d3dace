-- Fifty tables, each the one that completes the most queries of people after those before it.
-- uses: human_reads
WITH RECURSIVE candidates AS (
    SELECT node, row_number() OVER (ORDER BY count(*) DESC, node) AS number
    FROM human_reads
    WHERE [lower(node.catalog_name), lower(node.schema_name), lower(node.table_name)] IN (
        SELECT [lower(table_catalog), lower(table_schema), lower(table_name)] FROM existing_tables
        WHERE listed_on = (SELECT max(listed_on) FROM existing_tables)
    )
    GROUP BY node
), needs AS (
    SELECT number, list(coalesce(number, 0)) OVER (PARTITION BY query_id) AS needed
    FROM human_reads LEFT JOIN candidates USING (node)
), picks (chosen, gain) AS (
    SELECT []::BIGINT[], 0::BIGINT
    UNION ALL (
        SELECT chosen || [number], count(*) FILTER (list_has_all(chosen || [number], needed))
        FROM picks JOIN needs ON NOT list_contains(chosen, number)
        WHERE len(chosen) < 50
        GROUP BY chosen, number ORDER BY 2 DESC, number LIMIT 1
    )
)
SELECT len(chosen)::INT AS pick_no, node.*, gain AS queries_gained,
       (sum(gain) OVER (ORDER BY len(chosen)))::BIGINT AS queries_answerable
FROM picks JOIN candidates ON number = chosen[-1]
