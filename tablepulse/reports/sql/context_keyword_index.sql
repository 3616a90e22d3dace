-- The tables that have each word in their names or descriptions, best match first.
-- uses: documented_tables
WITH texts AS (
    SELECT *, table_name AS text, true AS is_name FROM documented_tables
    UNION ALL
    SELECT *, unnest(list_concat([schema_name, description], column_names, column_descriptions)),
           false
    FROM documented_tables
), entries AS (
    SELECT lower(word) AS keyword, catalog_name, schema_name, table_name, tier, priority_score,
           count(*) AS occurrences, bool_or(is_name) AS in_name
    FROM (SELECT *, unnest(regexp_extract_all(text, '[\pL\pM\pN]+')) AS word FROM texts)
    GROUP BY ALL
)
SELECT * EXCLUDE (priority_score), count(*) OVER (PARTITION BY keyword) AS table_count,
       row_number() OVER (
           PARTITION BY keyword
           ORDER BY in_name DESC, priority_score DESC, catalog_name, schema_name, table_name
       ) AS match_rank
FROM entries
