-- The tables and views with a usable name in the warehouse's access log.
WITH lists AS (
    SELECT *, unnest([false, true]) AS is_output,
           unnest([objects_accessed, objects_modified]) AS objects
    FROM (SELECT DISTINCT * FROM access_history)
), entries AS (
    SELECT *, unnest(objects) AS entry, generate_subscripts(objects, 1)::INT AS object_no FROM lists
), usable AS (
    SELECT *, [if(part[1] = '"', part[2:-2], lower(part))
               FOR part IN regexp_extract_all(entry.object_name, '"[^"]+"|[^."]+')] AS parts
    FROM entries
    WHERE entry.object_domain IN ('Table', 'View')
      AND regexp_full_match(entry.object_name || '.', '(("[^"]+"|[^."]+)\.){3}')
)
SELECT query_id, is_output, object_no, query_start_time AS create_time, lower(user_name) AS usr,
       parts[1] AS catalog_name, parts[2] AS schema_name, parts[3] AS table_name,
       entry.column_names
FROM usable
