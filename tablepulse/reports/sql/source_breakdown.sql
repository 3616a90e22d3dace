-- Each table's clients.
-- uses: user_access_backfill
SELECT *, queries_from_source / sum(queries_from_source) OVER same_table AS source_share,
       row_number() OVER (same_table ORDER BY queries_from_source DESC, source) AS source_rank
FROM (
    SELECT catalog_name, schema_name, table_name, source,
           sum(query_count)::BIGINT AS queries_from_source,
           sum(if(user_type = 'human', query_count, 0))::BIGINT AS human_queries
    FROM user_access_backfill GROUP BY ALL
)
WINDOW same_table AS (PARTITION BY catalog_name, schema_name, table_name)
