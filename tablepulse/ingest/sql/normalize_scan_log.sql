-- One row per statement, table and direction, under the name that the table's id had then.
WITH named AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM scan_log WHERE step_kind IN ('scan', 'insert', 'delete')) AS slice
    JOIN (SELECT DISTINCT * FROM statement_log) USING (statement_id)
    ASOF JOIN table_dictionary entry ON slice.table_id = entry.table_id AND started_at >= valid_from
)
SELECT statement_id::VARCHAR AS query_id, database_name AS catalog_name, schema_name, table_name,
       step_kind <> 'scan' AS is_output, started_at AS create_time, lower(user_name) AS usr,
       client_name AS source,
       CASE aborted WHEN true THEN 'FAILED' WHEN false THEN 'FINISHED' END AS query_state,
       sum(byte_count)::BIGINT AS physical_bytes, sum(row_count)::BIGINT AS physical_rows
FROM named
GROUP BY ALL
HAVING count(database_name || schema_name || table_name) > 0
