-- Each table's users in the 1, 7 and 30 days up to each day of use.
-- uses: table_access_facts
WITH visits AS (
    SELECT DISTINCT catalog_name, schema_name, table_name, query_date AS day, lower(usr) AS login
    FROM table_access_facts
)
SELECT catalog_name, schema_name, table_name, query_date,
       count(DISTINCT login) FILTER (day = query_date) AS users_1d,
       count(DISTINCT login) FILTER (day > query_date - 7) AS users_7d,
       count(DISTINCT login) AS users_30d
FROM (SELECT DISTINCT catalog_name, schema_name, table_name, day AS query_date FROM visits)
JOIN visits USING (catalog_name, schema_name, table_name)
WHERE day BETWEEN query_date - 29 AND query_date
GROUP BY ALL
