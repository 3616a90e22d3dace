-- The best HR record per address and per handle.
WITH offers AS (
    SELECT *, unnest(['email', 'handle']) AS key_kind,
           lower(unnest([primary_work_email, first_name || '.' || last_name])) AS lookup_key
    FROM employee_list
    WHERE NOT is_deleted AND first_name || last_name IS NOT NULL
)
SELECT DISTINCT ON (key_kind, lookup_key)
       key_kind, lookup_key, record_id, full_name, job_title, cost_center, cost_center_hierarchy,
       count(*) OVER (PARTITION BY key_kind, lookup_key) AS candidate_count
FROM offers
WHERE lookup_key IS NOT NULL
ORDER BY key_kind, lookup_key, active_status IS DISTINCT FROM 1, record_id
