-- The sorted role names of each login.
SELECT lower(subject_user) AS user_email, list_sort(list(DISTINCT name)) AS roles
FROM role_grants JOIN access_roles ON role_id = id
WHERE user_email IS NOT NULL
GROUP BY ALL
