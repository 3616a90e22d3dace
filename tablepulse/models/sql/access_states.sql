-- The user access model after a backfill, after three weekly runs from the high mark on, and after
-- three that start 72 hours before it.
-- uses: table_access_facts, identity_resolution
WITH policies (state, lateness) AS (VALUES ('weekly', INTERVAL 0 HOUR), ('late', INTERVAL 72 HOUR)),
first_run AS (
    SELECT state, query_id, create_time FROM policies, table_access_facts
    WHERE logged_at < '2025-06-17 06:00' AND create_time >= '2024-12-19 06:00'
), second_run AS (
    FROM first_run
    UNION
    SELECT state, query_id, create_time FROM policies p, table_access_facts
    WHERE logged_at < '2025-06-24 06:00' AND create_time + lateness > (
        SELECT coalesce(max(create_time), '2024-12-26 06:00') FROM first_run WHERE state = p.state
    )
), taken AS (
    FROM second_run
    UNION
    SELECT state, query_id, create_time FROM policies p, table_access_facts
    WHERE logged_at < '2025-07-01 06:00' AND create_time + lateness > (
        SELECT coalesce(max(create_time), '2025-01-02 06:00') FROM second_run WHERE state = p.state
    )
    UNION
    SELECT 'backfill', query_id, create_time FROM table_access_facts
    WHERE logged_at < '2025-07-01 06:00' AND create_time >= '2025-01-02 06:00'
), counted AS (
    SELECT state, catalog_name, schema_name, table_name, lower(usr) AS user_email,
           coalesce(source, '<unknown>') AS source, min(query_date) AS first_accessed,
           max(query_date) AS last_accessed, max(create_time) AS last_accessed_ts,
           count(DISTINCT query_id) AS query_count, count(*) FILTER (is_output) AS write_count,
           count(*) FILTER (NOT is_output) AS read_count,
           coalesce(sum(physical_bytes), 0)::BIGINT AS bytes_scanned,
           coalesce(sum(physical_rows), 0)::BIGINT AS rows_scanned
    FROM taken JOIN table_access_facts USING (query_id, create_time)
    GROUP BY ALL
)
SELECT counted.*, coalesce(user_type, 'human') AS user_type,
       employee_name, job_title, cost_center, cost_center_hierarchy, roles
FROM counted LEFT JOIN identity_resolution USING (user_email)
