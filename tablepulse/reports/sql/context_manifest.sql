-- What an assistant is told about each live table.
-- uses: documented_tables, history_objects, join_suggestions
WITH column_reads AS (
    SELECT [lower(catalog_name), lower(schema_name), lower(table_name)] AS folded,
           lower(entry) AS name, count(DISTINCT query_id) AS queries
    FROM (SELECT *, unnest(column_names) AS entry FROM history_objects WHERE NOT is_output)
    WHERE entry IS NOT NULL GROUP BY ALL
), leading_columns AS (
    SELECT folded, list(name ORDER BY queries DESC, name)[:10] AS top_columns
    FROM column_reads GROUP BY ALL
), partners AS (
    SELECT catalog_name, schema_name, table_name,
           list(concat_ws('.', partner_catalog, partner_schema, partner_table)
                ORDER BY partner_rank) AS join_partners
    FROM join_suggestions GROUP BY ALL
)
SELECT t.*, if(tier < 3, top_columns, NULL) AS top_columns,
       if(tier < 3, join_partners, NULL) AS join_partners
FROM documented_tables t
LEFT JOIN leading_columns
  ON folded = [lower(t.catalog_name), lower(t.schema_name), lower(t.table_name)]
LEFT JOIN partners USING (catalog_name, schema_name, table_name)
