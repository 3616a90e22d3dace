-- The most read columns of each table.
-- uses: history_objects
WITH reads AS (FROM history_objects WHERE NOT is_output),
per_table AS (
    SELECT catalog_name, schema_name, table_name, count(DISTINCT query_id) AS table_queries
    FROM reads GROUP BY ALL
), per_column AS (
    SELECT catalog_name, schema_name, table_name, lower(entry) AS column_name,
           count(DISTINCT query_id) AS query_count, count(DISTINCT usr) AS unique_users
    FROM (SELECT *, unnest(column_names) AS entry FROM reads)
    WHERE entry IS NOT NULL GROUP BY ALL
)
SELECT per_column.*, query_count / table_queries AS query_share,
       row_number() OVER (
           PARTITION BY catalog_name, schema_name, table_name ORDER BY query_count DESC, column_name
       ) AS column_rank
FROM per_column JOIN per_table USING (catalog_name, schema_name, table_name)
