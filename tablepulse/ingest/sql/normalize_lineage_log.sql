-- The lineage log as common access rows.
WITH accesses (query_id, catalog_name, schema_name, table_name, is_output) AS (
    SELECT statement_id, source_catalog, source_schema, source_table, false FROM lineage_log
    UNION
    SELECT statement_id, target_catalog, target_schema, target_table, true FROM lineage_log
), statements AS (
    SELECT statement_id AS query_id, min(event_time) AS create_time, min(lower(created_by)) AS usr
    FROM lineage_log GROUP BY ALL
)
FROM accesses JOIN statements USING (query_id)
WHERE catalog_name || schema_name || table_name IS NOT NULL
