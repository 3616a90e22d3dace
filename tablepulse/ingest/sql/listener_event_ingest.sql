-- One row per access of each query's first valid delivery.
-- uses: valid_deliveries
WITH events AS (
    SELECT DISTINCT ON (query_id) *,
           if(json_type(event, '$.tables') = 'ARRAY', event -> '$.tables[*]', []) AS entries
    FROM valid_deliveries ORDER BY query_id, delivery_id
), fields AS (
    SELECT *, entries[access_no] AS entry,
           [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN [
               event.context.user, event.context.source, event.context.resource_group,
               entry -> 'catalog', entry -> 'schema', entry -> 'table'
           ]] AS texts,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT'), try_cast(v AS BIGINT), NULL) FOR v IN [
               event.stats.wall_ms, event.stats.cpu_ms, event.stats.queued_ms,
               entry -> 'bytes', entry -> 'rows'
           ]] AS numbers
    FROM (
        SELECT *, unnest(generate_series(least(len(entries), 1), len(entries))) AS access_no
        FROM events
    )
)
SELECT query_id, access_no::INT AS access_no, delivery_id, create_time, query_state,
       texts[1] AS usr, texts[2] AS source, texts[3] AS resource_group_id,
       numbers[1] AS wall_time_ms, numbers[2] AS cpu_time_ms, numbers[3] AS queued_time_ms,
       texts[4] AS catalog_name, texts[5] AS schema_name, texts[6] AS table_name,
       if(json_type(entry, '$.output') = 'BOOLEAN', (entry ->> 'output') = 'true', NULL)
           AS is_output,
       numbers[4] AS physical_bytes, numbers[5] AS physical_rows
FROM fields
