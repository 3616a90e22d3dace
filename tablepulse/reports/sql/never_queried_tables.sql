-- Listed tables that the log never names.
-- uses: listed_tables, latest_dbt_models
WITH first_listings (catalog_name, schema_name, table_name, first_listed) AS (
    SELECT lower(table_catalog), lower(table_schema), lower(table_name), min(listed_on)
    FROM existing_tables GROUP BY ALL
)
SELECT catalog_name, schema_name, table_name, first_listed,
       dbt_unique_id IS NOT NULL AS is_dbt_model, dbt_owner
FROM listed_tables
JOIN first_listings USING (catalog_name, schema_name, table_name)
LEFT JOIN latest_dbt_models USING (catalog_name, schema_name, table_name)
ANTI JOIN (SELECT lower(COLUMNS('_name$')) FROM query_tables)
  USING (catalog_name, schema_name, table_name)
WHERE listed_on = (SELECT max(listed_on) FROM existing_tables)
