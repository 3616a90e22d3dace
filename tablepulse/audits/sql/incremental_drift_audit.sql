-- The tables that the user access model undercounts.
-- uses: table_usage_accumulate, user_access_incremental
WITH stored AS (
    SELECT catalog_name, schema_name, table_name,
           sum(query_count)::BIGINT AS queries, sum(bytes_scanned)::BIGINT AS bytes
    FROM user_access_incremental GROUP BY ALL
)
SELECT catalog_name, schema_name, table_name, total_query_count AS true_queries,
       coalesce(queries, 0) AS stored_queries, true_queries - stored_queries AS missed_queries,
       total_bytes_scanned AS true_bytes, coalesce(bytes, 0) AS stored_bytes
FROM table_usage_accumulate LEFT JOIN stored USING (catalog_name, schema_name, table_name)
WHERE missed_queries <> 0
