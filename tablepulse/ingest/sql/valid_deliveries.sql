-- The listener's deliveries that hold a usable event.
WITH parsed AS (
    SELECT delivery_id, try_cast(payload AS JSON) AS event FROM listener_events
), typed AS (
    SELECT *, event ->> 'query_id' AS query_id, event ->> 'state' AS query_state,
           make_timestamp(epoch_us(try_cast(event ->> 'create_time' AS TIMESTAMPTZ))) AS create_time
    FROM parsed
    WHERE json_type(event, '$.query_id') = 'VARCHAR' AND json_type(event, '$.state') = 'VARCHAR'
      AND regexp_full_match(
          event ->> 'create_time',
          '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
      )
)
FROM typed WHERE query_id <> '' AND query_state <> '' AND create_time IS NOT NULL
