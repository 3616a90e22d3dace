-- The performance model per month, user type and team.
-- uses: query_performance_backfill
SELECT *, failed_count / nullif(successful_count + failed_count, 0) AS failure_rate,
       sum_cpu_ms / nullif(sum(sum_cpu_ms) OVER (PARTITION BY month_start), 0) AS cpu_share
FROM (
    SELECT date_trunc('month', date)::DATE AS month_start, user_type, cost_center,
           count(DISTINCT user_email) AS active_users,
           sum(COLUMNS('_count$|^sum_cpu_ms|^sum_bytes_scanned|over_10s$'))::BIGINT,
           max(max_wall_ms) AS max_wall_ms
    FROM query_performance_backfill GROUP BY ALL
)
