-- The size of each model after a backfill and after the next day's update.
-- uses: table_access_facts
WITH first_facts AS (
    FROM table_access_facts
    WHERE create_time >= '2025-01-01 06:00' AND logged_at < '2025-06-30 06:00'
), visible AS (
    FROM table_access_facts WHERE logged_at < '2025-07-01 06:00'
), last_week AS (
    FROM visible WHERE create_time >= '2025-06-24 06:00'
), facts AS (
    SELECT unnest(['table_usage', 'user_access']) AS model_name, 0 AS day, true AS counts, *
    FROM first_facts
    UNION ALL
    SELECT 'table_usage', 1, false, * FROM last_week
    UNION ALL
    SELECT 'table_usage', 1, true, *
    FROM last_week ANTI JOIN first_facts USING (catalog_name, schema_name, table_name)
    UNION ALL
    SELECT 'user_access', 1, true, * FROM visible
    WHERE create_time > (SELECT coalesce(max(create_time), '2025-01-02 06:00') FROM first_facts)
), days AS (
    SELECT day, create_time::DATE AS date, lower(usr) AS login,
           coalesce(source, '<unknown>') AS client,
           coalesce(resource_group_id, '(unassigned)') AS queue,
           count(DISTINCT query_id) AS queries, sum(total_bytes) AS bytes
    FROM (
        VALUES (0, TIMESTAMP '2025-01-01 06:00', TIMESTAMP '2025-06-30 06:00'),
               (1, '2025-06-28 06:00', '2025-07-01 06:00')
    ) AS runs (day, start, run_time)
    JOIN completed_queries ON create_time >= start AND logged_at < run_time AND usr IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT model_name, run, count(DISTINCT query_id) FILTER (counts) AS queries,
           sum(physical_bytes) FILTER (counts) AS bytes, max(query_date) AS date
    FROM facts JOIN range(2) AS runs (run) ON day <= run
    GROUP BY model_name, run, catalog_name, schema_name, table_name,
             if(model_name = 'user_access', [lower(usr), coalesce(source, '<unknown>')], NULL)
    UNION ALL
    SELECT 'query_performance', run, queries, bytes, date
    FROM days JOIN range(2) AS runs (run) ON day <= run
    QUALIFY day = max(day) OVER (PARTITION BY run, date, login, client, queue)
)
SELECT model_name, DATE '2025-06-30' + run::INT AS run_date,
       ['backfill', 'incremental'][run + 1] AS run_mode, count(date) AS row_count,
       coalesce(sum(queries), 0)::BIGINT AS query_total,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_total, max(date) AS latest_date
FROM (
    SELECT unnest(['table_usage', 'user_access', 'query_performance']) AS model_name, range AS run
    FROM range(2)
) LEFT JOIN stored USING (model_name, run)
GROUP BY model_name, run
