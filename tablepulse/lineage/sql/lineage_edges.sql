-- Which tables feed which.
-- uses: table_edges
SELECT source.catalog_name AS source_catalog, source.schema_name AS source_schema,
       source.table_name AS source_table, target.catalog_name AS target_catalog,
       target.schema_name AS target_schema, target.table_name AS target_table,
       query_count, first_seen_ts, last_seen_ts
FROM table_edges
