-- The holders of each role and their recent use.
-- uses: table_access_facts
WITH holders AS (
    SELECT DISTINCT name AS role_name, lower(subject_user) AS holder
    FROM access_roles LEFT JOIN role_grants ON role_id = id
)
SELECT role_name, count(DISTINCT holder) AS holder_count,
       count(DISTINCT lower(usr)) AS active_holders,
       count(DISTINCT holder) FILTER (is_output) AS writing_holders,
       count(DISTINCT query_id) AS query_count,
       count(DISTINCT (catalog_name, schema_name, table_name))
           FILTER (usr IS NOT NULL) AS table_count
FROM holders
LEFT JOIN table_access_facts ON holder = lower(usr) AND create_time >= '2025-04-02 06:00'
GROUP BY ALL
