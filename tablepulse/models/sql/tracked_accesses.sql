-- The accesses that name a real table.
FROM query_tables
WHERE catalog_name NOT IN ('system', 'jmx', 'tpch', 'tpcds', 'metadb')
  AND schema_name <> 'information_schema'
  AND NOT regexp_matches(table_name, '^tmp.|..dbt_tmp|\$', 's')
