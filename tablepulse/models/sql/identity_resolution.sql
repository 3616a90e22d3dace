-- Every login with its employee and roles.
-- uses: login_types, employee_directory, user_roles
WITH addresses AS (
    SELECT user_email, hr_email, 'alias' AS resolved_by
    FROM login_types JOIN email_aliases ON login_email = user_email
    WHERE hr_email IS NOT NULL
    UNION ALL
    SELECT user_email, lookup_key, 'bridge'
    FROM login_types
    JOIN employee_directory ON lookup_key = split_part(user_email, '@', 1) || '@corp.example'
    WHERE key_kind = 'email' AND ends_with(user_email, '@legacy.example')
    UNION ALL
    SELECT user_email, user_email, 'login' FROM login_types
), chosen AS (
    SELECT DISTINCT ON (user_email) * FROM addresses ORDER BY user_email, resolved_by, hr_email
)
SELECT DISTINCT ON (user_email)
       user_email, user_type, hr_email, resolved_by, coalesce(key_kind, 'none') AS matched_by,
       record_id, full_name AS employee_name, job_title, cost_center, cost_center_hierarchy, roles
FROM login_types
JOIN (
    SELECT *, unnest(['email', 'handle']) AS kind,
           unnest([hr_email, split_part(hr_email, '@', 1)]) AS wanted
    FROM chosen
) USING (user_email)
LEFT JOIN employee_directory ON key_kind = kind AND lookup_key = wanted
LEFT JOIN user_roles USING (user_email)
ORDER BY user_email, matched_by
