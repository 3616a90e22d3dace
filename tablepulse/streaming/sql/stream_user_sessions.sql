-- Each login's runs of queries without a pause of over 30 minutes.
-- uses: single_queries
WITH marked AS (
    SELECT *, (create_time <= INTERVAL 30 MINUTE + lag(create_time) OVER (
               PARTITION BY user_email ORDER BY create_time
           )) IS NOT TRUE AS opens
    FROM single_queries WHERE usr IS NOT NULL
), assigned AS (
    SELECT *, max(create_time) FILTER (opens) OVER (PARTITION BY user_email ORDER BY create_time)
               AS session_start
    FROM marked
)
SELECT user_email, session_start, max(create_time) AS session_end, count(*) AS query_count,
       count(*) FILTER (query_state = 'FAILED') AS failed_count,
       coalesce(sum(cpu_time_ms), 0)::BIGINT AS sum_cpu_ms
FROM assigned GROUP BY ALL
