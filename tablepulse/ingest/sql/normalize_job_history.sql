-- The job service's finished jobs as common access rows.
WITH done AS (
    FROM job_history
    QUALIFY exported_at = max(exported_at) OVER (PARTITION BY job_id) AND job_state = 'DONE'
), entries AS (
    SELECT *, unnest(referenced_tables) AS entry, false AS is_output FROM done
    UNION ALL
    SELECT *, destination_table, true FROM done
)
SELECT DISTINCT job_id AS query_id, entry.project_id AS catalog_name,
       entry.dataset_id AS schema_name, entry.table_id AS table_name, is_output,
       creation_time AS create_time, lower(user_email) AS usr,
       CASE WHEN error_result IS NULL THEN 'FINISHED'
            WHEN error_result.reason = 'stopped' THEN 'CANCELED' ELSE 'FAILED' END AS query_state
FROM entries
WHERE catalog_name || table_name IS NOT NULL AND schema_name[1] <> '_'
