-- What becomes of every raw access.
-- uses: single_queries
SELECT catalog_name,
       CASE WHEN query_state IS NULL THEN 'no_query'
            WHEN query_state <> 'FINISHED' THEN 'not_finished'
            WHEN catalog_name || schema_name || table_name IS NULL THEN 'null_name'
            WHEN catalog_name IN ('system', 'jmx', 'tpch', 'tpcds', 'metadb') THEN 'system_catalog'
            WHEN schema_name = 'information_schema' THEN 'system_schema'
            WHEN table_name[:4] = 'tmp_' THEN 'temp_table'
            WHEN regexp_matches(table_name, '^tmp.', 's') THEN 'temp_lookalike'
            WHEN regexp_matches(table_name, '..dbt_tmp', 's') THEN 'build_temp'
            WHEN contains(table_name, '$') THEN 'hidden_table'
            ELSE 'kept' END AS outcome,
       count(*) AS access_rows, count(DISTINCT query_id) AS query_count,
       coalesce(sum(physical_bytes), 0)::BIGINT AS bytes_scanned
FROM query_tables LEFT JOIN single_queries USING (query_id)
GROUP BY ALL
