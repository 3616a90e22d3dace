-- The table usage model after a backfill on either of two dates, and after three weekly runs.
-- uses: usage_per_run, listed_tables, latest_dbt_models
WITH runs (state, run_date, days) AS (
    VALUES ('earlier', DATE '2025-06-17', 180), ('backfill', DATE '2025-07-01', 180),
           ('weekly', DATE '2025-06-17', 180), ('weekly', DATE '2025-06-24', 7),
           ('weekly', DATE '2025-07-01', 7)
), entered AS (
    SELECT * EXCLUDE (days) REPLACE (
               min(first_accessed) OVER same_table AS first_accessed,
               max(last_accessed) OVER same_table AS last_accessed
           ),
           [lower(catalog_name), lower(schema_name), lower(table_name)] AS folded
    FROM runs JOIN usage_per_run USING (run_date, days)
    WINDOW same_table AS (PARTITION BY state, catalog_name, schema_name, table_name)
    QUALIFY run_date = min(run_date) OVER same_table
), checked AS (
    SELECT e.*, max(r.run_date) AS today, max(l.listed_on) AS last_found,
           list(r.run_date ORDER BY r.run_date) AS checks
    FROM entered e
    JOIN runs r ON r.state = e.state AND r.run_date >= e.run_date
    LEFT JOIN listed_tables l
      ON l.listed_on = r.run_date AND folded = [l.catalog_name, l.schema_name, l.table_name]
    GROUP BY ALL
)
SELECT c.* EXCLUDE (run_date, folded, today, last_found, checks),
       today - last_accessed AS days_since_last_access,
       CASE WHEN days_since_last_access <= 30 THEN 'active'
            WHEN days_since_last_access <= 90 THEN 'low_usage'
            WHEN days_since_last_access <= 180 THEN 'unused'
            ELSE 'stale' END AS usage_status,
       last_found IS NOT DISTINCT FROM today AS table_exists,
       CASE WHEN c.catalog_name IN ('lakehouse', 'warehouse')
            THEN [day FOR day IN checks IF last_found IS NULL OR day > last_found][1]
       END AS removed_at,
       m.table_name IS NOT NULL AS is_dbt_model,
       m.* EXCLUDE (catalog_name, schema_name, table_name)
FROM checked c
LEFT JOIN latest_dbt_models m ON folded = [m.catalog_name, m.schema_name, m.table_name]
