-- Table use over all five engines.
-- uses: table_access_facts, listener_event_ingest, normalize_access_history
-- uses: normalize_job_history, normalize_lineage_log
WITH everywhere AS (
    SELECT 'main' AS platform, * REPLACE (query_id::VARCHAR AS query_id) FROM table_access_facts
    UNION ALL BY NAME SELECT 'listener' AS platform, * FROM listener_event_ingest
    UNION ALL BY NAME SELECT 'history' AS platform, * FROM normalize_access_history
    UNION ALL BY NAME SELECT 'jobs' AS platform, * FROM normalize_job_history
    UNION ALL BY NAME SELECT 'lineage' AS platform, * FROM normalize_lineage_log
)
SELECT lower(catalog_name) AS catalog_name, lower(schema_name) AS schema_name,
       lower(table_name) AS table_name, count(DISTINCT (platform, query_id)) AS query_count,
       count(DISTINCT lower(usr)) AS unique_users, max(create_time)::DATE AS last_accessed,
       max(create_time::DATE) FILTER (platform = 'main') AS main_last_accessed,
       list_sort(list(DISTINCT platform)) AS platforms
FROM everywhere e
WHERE coalesce(query_state, 'FINISHED') = 'FINISHED'
  AND e.catalog_name NOT IN ('system', 'jmx', 'tpch', 'tpcds', 'metadb')
  AND e.schema_name <> 'information_schema'
  AND NOT regexp_matches(e.table_name, '^tmp.|..dbt_tmp|\$', 's')
GROUP BY ALL
