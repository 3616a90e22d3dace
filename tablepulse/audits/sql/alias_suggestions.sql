-- Employees whose name resembles an unmatched login.
-- uses: identity_resolution, employee_directory
WITH logins AS (
    SELECT user_email,
           split_part(user_email, '@', 1)
               .regexp_extract('^([^.]+)\.(.+)$', ['given', 'family']) AS a
    FROM identity_resolution WHERE user_type = 'human' AND matched_by = 'none'
), handles AS (
    SELECT *, regexp_extract(lookup_key, '^([^.]+)\.(.+)$', ['given', 'family']) AS b
    FROM employee_directory WHERE key_kind = 'handle'
)
SELECT user_email, lookup_key AS candidate_handle, record_id, full_name AS employee_name,
       count(*) OVER (PARTITION BY user_email) AS candidate_count
FROM logins JOIN handles ON a.family = b.family
WHERE a.family <> '' AND (starts_with(a.given, b.given) OR starts_with(b.given, a.given))
