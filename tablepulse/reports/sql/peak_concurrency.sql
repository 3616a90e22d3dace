-- The most queries in flight per resource group and day, counted at every start.
-- uses: single_queries
WITH flights AS (
    SELECT resource_group_id, create_time, create_time + to_milliseconds(wall_time_ms) AS end_time
    FROM single_queries WHERE wall_time_ms > 0
), days AS (
    SELECT *, unnest(range(date_trunc('day', create_time), end_time, INTERVAL 1 DAY)) AS midnight
    FROM flights
), levels AS (
    SELECT resource_group_id, midnight, instant, count(*) AS query_count,
           count(*) FILTER (create_time <= instant AND instant < end_time) AS in_flight
    FROM (
        SELECT DISTINCT resource_group_id, midnight, greatest(create_time, midnight) AS instant
        FROM days
    ) JOIN days USING (resource_group_id, midnight)
    GROUP BY ALL
)
SELECT DISTINCT ON (1, 2) resource_group_id, midnight::DATE AS date, query_count,
       in_flight AS peak_queries, instant AS peak_at
FROM levels
ORDER BY 1, 2, in_flight DESC, instant
