-- The logins on the legacy domain.
-- uses: identity_resolution, single_queries
SELECT user_email, hr_email, resolved_by, matched_by, employee_name,
       count(*) AS query_count, max(create_time) AS last_seen_ts
FROM identity_resolution JOIN single_queries USING (user_email)
WHERE ends_with(user_email, '@legacy.example')
GROUP BY ALL
