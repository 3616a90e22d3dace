-- Daily performance figures over the whole log, each query once.
-- uses: single_queries
SELECT create_time::DATE AS date, user_email, coalesce(source, '<unknown>') AS source,
       resource_group_id, count(*) AS query_count,
       count(*) FILTER (query_state = 'FINISHED') AS successful_count,
       count(*) FILTER (query_state = 'FAILED') AS failed_count,
       coalesce(sum(wall_time_ms), 0)::BIGINT AS sum_wall_ms,
       coalesce(sum(cpu_time_ms), 0)::BIGINT AS sum_cpu_ms,
       coalesce(sum(total_bytes), 0)::BIGINT AS sum_bytes_scanned,
       count(*) FILTER (queued_time_ms > 1000) AS queries_queued_over_1s,
       count(*) FILTER (queued_time_ms > 10000) AS queries_queued_over_10s,
       max(wall_time_ms) AS max_wall_ms, quantile_disc(wall_time_ms, 0.5) AS p50_wall_ms,
       quantile_disc(wall_time_ms, 0.95) AS p95_wall_ms,
       quantile_disc(wall_time_ms, 0.99) AS p99_wall_ms
FROM single_queries WHERE usr IS NOT NULL GROUP BY ALL
