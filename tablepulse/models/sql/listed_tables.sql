-- The distinct user tables of each listing, in lower case.
SELECT DISTINCT lower(table_catalog) AS catalog_name, lower(table_schema) AS schema_name,
       lower(table_name) AS table_name, listed_on
FROM existing_tables
WHERE table_schema NOT IN ('information_schema', 'pg_catalog')
