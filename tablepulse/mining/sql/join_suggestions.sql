-- The five tables most often read with each table.
-- uses: table_uses
WITH reads AS (
    SELECT query_id, node, count(*) OVER (PARTITION BY node) AS queries
    FROM table_uses WHERE NOT is_output
), pairs AS (
    SELECT a.node, b.node AS partner, count(*) AS shared_queries,
           count(*) / any_value(a.queries) AS confidence, any_value(b.queries) AS partner_queries
    FROM reads a JOIN reads b USING (query_id) WHERE a.node <> b.node GROUP BY 1, 2
)
SELECT node.*,
       row_number() OVER (PARTITION BY node ORDER BY shared_queries DESC, partner) AS partner_rank,
       partner.catalog_name AS partner_catalog, partner.schema_name AS partner_schema,
       partner.table_name AS partner_table, shared_queries, confidence,
       confidence / (partner_queries / (SELECT count(DISTINCT query_id) FROM reads)) AS lift
FROM pairs WHERE shared_queries >= 2
QUALIFY partner_rank <= 5
