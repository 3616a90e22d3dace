-- When each table appeared, went and came back.
-- uses: listed_tables
WITH listings AS (
    SELECT listed_on, row_number() OVER (ORDER BY listed_on) AS number
    FROM (SELECT DISTINCT listed_on FROM existing_tables)
), stays AS (
    SELECT *, number - row_number() OVER (
               PARTITION BY catalog_name, schema_name, table_name ORDER BY number
           ) AS stay
    FROM listed_tables JOIN listings USING (listed_on)
), spans AS (
    SELECT catalog_name, schema_name, table_name, min(listed_on) AS first_listed,
           max(listed_on) AS last_listed, count(DISTINCT stay) - 1 AS times_returned
    FROM stays GROUP BY ALL
)
SELECT catalog_name, schema_name, table_name, first_listed, last_listed,
       last_listed = (SELECT max(listed_on) FROM listings) AS table_exists,
       (SELECT min(listed_on) FROM listings WHERE listed_on > last_listed) AS removed_at,
       times_returned
FROM spans
