-- The access counts after three weekly runs that allow for late queries.
-- uses: access_states
SELECT * EXCLUDE (
    state, user_type, employee_name, job_title, cost_center, cost_center_hierarchy, roles
)
FROM access_states WHERE state = 'late'
