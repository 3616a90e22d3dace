-- Each live table with its description and the lists about its columns that its tier carries.
-- uses: ranked_tables
WITH descriptions AS (
    SELECT DISTINCT ON (folded)
           [lower(database_name), lower(schema_name), lower(alias)] AS folded, description
    FROM dbt_models
    ORDER BY folded, generated_at DESC NULLS LAST,
             unique_id, materialization, owner, tags, path, package_name, description
), entries AS (
    SELECT *, [lower(table_catalog), lower(table_schema), lower(table_name)] AS folded
    FROM table_columns
    QUALIFY captured_on = max(captured_on) OVER (PARTITION BY folded)
        AND entry_id = max(entry_id) OVER (PARTITION BY folded, captured_on, ordinal_position)
), lists AS (
    SELECT folded, list(column_name ORDER BY ordinal_position) AS names,
           list(data_type ORDER BY ordinal_position) AS types,
           list(description ORDER BY ordinal_position) AS descriptions,
           list(sample_values ORDER BY ordinal_position) AS samples
    FROM entries GROUP BY folded
)
SELECT catalog_name, schema_name, table_name, tier, priority_score, description, dbt_owner,
       if(tier <= 2, names, NULL) AS column_names, if(tier <= 2, types, NULL) AS column_types,
       if(tier = 1, lists.descriptions, NULL) AS column_descriptions,
       if(tier = 1, samples, NULL) AS column_samples
FROM (
    SELECT *, [lower(catalog_name), lower(schema_name), lower(table_name)] AS folded
    FROM ranked_tables WHERE state = 'backfill'
)
LEFT JOIN descriptions USING (folded)
LEFT JOIN lists USING (folded)
