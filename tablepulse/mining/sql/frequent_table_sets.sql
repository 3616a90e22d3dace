-- Sets of two to four tables that ten queries read together.
-- uses: table_access_facts
WITH RECURSIVE reads AS (
    SELECT DISTINCT query_id, concat_ws('.', catalog_name, schema_name, table_name) AS name
    FROM table_access_facts WHERE NOT is_output
), sightings (query_id, names) AS (
    SELECT query_id, [name] FROM reads
    UNION ALL
    SELECT query_id, names || [name] FROM sightings JOIN reads USING (query_id)
    WHERE name > names[-1] AND len(names) < 4
    QUALIFY count(*) OVER (PARTITION BY names, name) >= 10
)
SELECT array_to_string(names, ' + ') AS table_set, len(names)::INT AS set_size,
       count(*) AS query_count, count(*) / (SELECT count(DISTINCT query_id) FROM reads) AS support
FROM sightings WHERE len(names) > 1
GROUP BY names
