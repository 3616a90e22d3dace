-- The newest metadata per managed table.
SELECT DISTINCT ON (1, 2, 3)
       lower(database_name) AS catalog_name, lower(schema_name) AS schema_name,
       lower(alias) AS table_name, unique_id AS dbt_unique_id,
       materialization AS dbt_materialization, owner AS dbt_owner, tags AS dbt_tags,
       path AS dbt_path, package_name AS dbt_package
FROM dbt_models
WHERE database_name || schema_name || alias IS NOT NULL
ORDER BY 1, 2, 3, generated_at DESC NULLS LAST, 4, 5, 6, 7, 8, 9
