-- Waits and the heaviest login per resource group and hour.
-- uses: single_queries
SELECT resource_group_id, hour_start, count(*) AS query_count,
       count(*) FILTER (queued_time_ms > 1000) AS queries_queued_over_1s,
       count(*) FILTER (queued_time_ms > 10000) AS queries_queued_over_10s,
       quantile_disc(queued_time_ms, 0.95) AS p95_queued_ms,
       coalesce(sum(cpu_time_ms), 0)::BIGINT AS sum_cpu_ms,
       any_value(user_email ORDER BY own_cpu_ms DESC, user_email) AS heaviest_user
FROM (
    SELECT *, date_trunc('hour', create_time) AS hour_start,
           sum(coalesce(cpu_time_ms, 0))
               OVER (PARTITION BY resource_group_id, hour_start, user_email) AS own_cpu_ms
    FROM single_queries
)
GROUP BY ALL
