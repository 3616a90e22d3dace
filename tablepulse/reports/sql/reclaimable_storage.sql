-- The bytes that each owner would free by dropping tables that nobody needs.
-- uses: removal_tracking, never_queried_tables, table_access_facts, lineage_safe_cleanup
-- uses: latest_dbt_models
WITH reasons (catalog_name, schema_name, table_name, reason) AS (
    SELECT catalog_name, schema_name, table_name, 1 FROM never_queried_tables
    UNION ALL
    SELECT lower(catalog_name), lower(schema_name), lower(table_name), 2
    FROM table_access_facts GROUP BY 1, 2, 3 HAVING DATE '2025-07-01' - max(query_date) > 90
    UNION ALL
    SELECT lower(catalog_name), lower(schema_name), lower(table_name), 3
    FROM lineage_safe_cleanup GROUP BY 1, 2, 3 HAVING bool_and(can_retire)
), sizes (catalog_name, schema_name, table_name, size) AS (
    SELECT DISTINCT ON (1, 2, 3)
           lower(database_name), lower(schema_name), lower(table_name), stored_bytes
    FROM table_dictionary WHERE stored_bytes >= 0
    ORDER BY 1, 2, 3, valid_from::DATE DESC, stored_bytes DESC
)
SELECT nullif(dbt_owner, '') AS dbt_owner, count(*) AS table_count,
       count(*) - count(size) AS unmeasured_tables,
       coalesce(sum(size) FILTER (reason = 1), 0)::BIGINT AS never_queried_bytes,
       coalesce(sum(size) FILTER (reason = 2), 0)::BIGINT AS idle_bytes,
       coalesce(sum(size) FILTER (reason = 3), 0)::BIGINT AS retirable_bytes,
       coalesce(sum(size), 0)::BIGINT AS reclaimable_bytes
FROM (SELECT catalog_name, schema_name, table_name, min(reason) AS reason FROM reasons GROUP BY ALL)
JOIN removal_tracking USING (catalog_name, schema_name, table_name)
LEFT JOIN sizes USING (catalog_name, schema_name, table_name)
LEFT JOIN latest_dbt_models USING (catalog_name, schema_name, table_name)
WHERE table_exists
GROUP BY 1
