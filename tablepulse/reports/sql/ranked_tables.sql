-- The live tables of each state of the usage model, with score, rank and tier.
-- uses: usage_states
WITH scored AS (
    SELECT *, total_query_count * unique_users AS weight,
           greatest(days_since_last_access, 1) AS days
    FROM usage_states WHERE table_exists AND days_since_last_access <= 90
)
SELECT *, (200 * weight + days) // (2 * days) / 100 AS priority_score,
       row_number() OVER (
           PARTITION BY state ORDER BY weight / days DESC, catalog_name, schema_name, table_name
       ) AS place,
       1 + (place > 50)::INT + (place > 200)::INT AS tier
FROM scored
