-- Every login with the employee found without aliases and domain pairs.
-- uses: login_types, employee_directory, user_roles
SELECT DISTINCT ON (user_email)
       user_email, record_id, user_type, full_name AS employee_name, job_title, cost_center,
       cost_center_hierarchy, roles
FROM (
    SELECT *, unnest(['email', 'handle']) AS kind,
           unnest([user_email, split_part(user_email, '@', 1)]) AS wanted
    FROM login_types
)
LEFT JOIN employee_directory ON key_kind = kind AND lookup_key = wanted
LEFT JOIN user_roles USING (user_email)
ORDER BY user_email, key_kind NULLS LAST
