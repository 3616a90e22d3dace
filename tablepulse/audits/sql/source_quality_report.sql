-- One row per check of the inputs.
WITH checks (check_name, rows_checked, rows_failed) AS (
    SELECT 'query_repeated', count(*), count(*) - count(DISTINCT query_id) FROM completed_queries
    UNION ALL
    SELECT 'query_no_user', count(*), count(*) - count(usr) FROM completed_queries
    UNION ALL
    SELECT 'query_bad_wall', count(*), count(*) FILTER ((wall_time_ms >= 0) IS NOT TRUE)
    FROM completed_queries
    UNION ALL
    SELECT 'query_no_tables', count(*), count(*) FILTER (
        query_state = 'FINISHED' AND query_id NOT IN (SELECT query_id FROM query_tables)
    ) FROM completed_queries
    UNION ALL
    SELECT 'access_orphan', count(*),
           count(*) FILTER (query_id NOT IN (SELECT query_id FROM completed_queries))
    FROM query_tables
    UNION ALL
    SELECT 'access_no_name', count(*), count(*) - count(catalog_name || schema_name || table_name)
    FROM query_tables
    UNION ALL
    SELECT 'access_no_direction', count(*), count(*) - count(is_output) FROM query_tables
    UNION ALL
    SELECT 'grant_unknown_role', count(*),
           count(*) FILTER (role_id NOT IN (SELECT id FROM access_roles))
    FROM role_grants
    UNION ALL
    SELECT 'alias_conflict', count(*), count(*) FILTER (login_email IN (
        SELECT login_email FROM email_aliases GROUP BY ALL HAVING count(DISTINCT hr_email) > 1
    )) FROM email_aliases
    UNION ALL
    SELECT 'employee_unusable', count(*), count(*) - count(is_deleted || first_name || last_name)
    FROM employee_list
    UNION ALL
    SELECT 'model_no_name', count(*), count(*) - count(database_name || schema_name || alias)
    FROM dbt_models
)
SELECT *, rows_failed = 0 AS passed FROM checks
