-- Each query's distinct tables and directions, with the three names as one value.
-- uses: table_access_facts
SELECT DISTINCT query_id, create_time, lower(usr) AS login, is_output,
       struct_pack(catalog_name, schema_name, table_name) AS node
FROM table_access_facts
