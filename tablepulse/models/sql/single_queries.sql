-- Each query once, with its login and its resource group filled in.
SELECT DISTINCT * REPLACE (coalesce(resource_group_id, '(unassigned)') AS resource_group_id),
       lower(usr) AS user_email
FROM completed_queries
