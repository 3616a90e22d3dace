-- Every login of the log with its kind.
SELECT DISTINCT lower(usr) AS user_email,
       CASE WHEN user_email[:3] = 'sa_' THEN 'service_account'
            WHEN user_email = '<sep-system-user>' THEN 'system'
            ELSE 'human' END AS user_type
FROM completed_queries
WHERE usr IS NOT NULL
