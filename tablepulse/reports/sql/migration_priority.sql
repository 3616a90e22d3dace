-- Each catalog's tables in migration waves.
-- uses: table_usage_backfill
SELECT catalog_name, schema_name, table_name, total_query_count, migration_rank,
       moved / everything AS cumulative_share,
       CASE WHEN moved - total_query_count < 0.80 * everything THEN 1
            WHEN moved - total_query_count < 0.95 * everything THEN 2 ELSE 3 END AS wave
FROM (
    SELECT *, row_number() OVER by_use AS migration_rank,
           (sum(total_query_count) OVER by_use)::BIGINT AS moved,
           (sum(total_query_count) OVER (PARTITION BY catalog_name))::BIGINT AS everything
    FROM table_usage_backfill WHERE table_exists
    WINDOW by_use AS (
        PARTITION BY catalog_name ORDER BY total_query_count DESC, schema_name, table_name
    )
)
