-- Each table's three busiest people.
-- uses: user_access_backfill, identity_resolution
WITH logins AS (
    SELECT catalog_name, schema_name, table_name, user_email, sum(query_count) AS queries
    FROM user_access_backfill WHERE user_type = 'human' AND user_email IS NOT NULL GROUP BY ALL
), people AS (
    SELECT catalog_name, schema_name, table_name,
           first(user_email ORDER BY queries DESC, user_email) AS user_email,
           employee_name, cost_center, sum(queries)::BIGINT AS query_count
    FROM logins JOIN identity_resolution USING (user_email)
    GROUP BY catalog_name, schema_name, table_name, employee_name, cost_center,
             coalesce('record ' || record_id, 'login ' || logins.user_email)
)
SELECT *, row_number() OVER (
           PARTITION BY catalog_name, schema_name, table_name ORDER BY query_count DESC, user_email
       ) AS user_rank
FROM people
QUALIFY user_rank <= 3
