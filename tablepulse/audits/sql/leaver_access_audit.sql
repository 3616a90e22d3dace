-- Former employees with roles or recent use.
-- uses: identity_resolution, table_access_facts
SELECT user_email, record_id, employee_name, i.cost_center, coalesce(len(roles), 0) AS role_count,
       count(DISTINCT query_id) FILTER (create_time >= '2025-06-01 06:00') AS recent_queries,
       count(DISTINCT (catalog_name, schema_name, table_name))
           FILTER (create_time >= '2025-06-01 06:00') AS recent_tables,
       max(create_time) AS last_accessed_ts
FROM identity_resolution i
JOIN employee_list USING (record_id)
LEFT JOIN table_access_facts ON lower(usr) = user_email
WHERE active_status IS DISTINCT FROM 1
GROUP BY ALL
HAVING role_count + recent_queries > 0
