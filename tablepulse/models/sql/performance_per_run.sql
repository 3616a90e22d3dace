-- The rows that each run of the performance model builds, for each way of running it.
-- uses: direct_identities
WITH runs (state, start, run_time) AS (
    VALUES ('backfill', TIMESTAMP '2025-01-02 06:00', TIMESTAMP '2025-07-01 06:00'),
           ('first', '2024-12-31 06:00', '2025-06-29 06:00'),
           ('by_key', '2025-06-27 06:00', '2025-06-30 06:00'),
           ('by_key', '2025-06-28 06:00', '2025-07-01 06:00'),
           ('by_day', '2025-06-27 00:00', '2025-06-30 06:00'),
           ('by_day', '2025-06-28 00:00', '2025-07-01 06:00')
), days AS (
    SELECT state, run_time, create_time::DATE AS date, lower(usr) AS user_email,
           coalesce(source, '<unknown>') AS source,
           coalesce(resource_group_id, '(unassigned)') AS resource_group_id,
           count(DISTINCT query_id) AS query_count,
           count(*) FILTER (query_state = 'FINISHED') AS successful_count,
           count(*) FILTER (query_state = 'FAILED') AS failed_count,
           coalesce(sum(wall_time_ms), 0)::BIGINT AS sum_wall_ms,
           coalesce(sum(cpu_time_ms), 0)::BIGINT AS sum_cpu_ms,
           coalesce(sum(queued_time_ms), 0)::BIGINT AS sum_queued_ms,
           coalesce(sum(total_bytes), 0)::BIGINT AS sum_bytes_scanned,
           coalesce(sum(output_bytes), 0)::BIGINT AS sum_output_bytes,
           coalesce(sum(total_rows), 0)::BIGINT AS sum_rows_scanned,
           max(wall_time_ms) AS max_wall_ms, max(peak_user_memory_bytes) AS max_mem_bytes,
           max(peak_task_total_memory) AS max_task_mem_bytes, max(queued_time_ms) AS max_queued_ms,
           coalesce(sum(completed_splits), 0)::BIGINT AS sum_splits,
           max(completed_splits) AS max_splits,
           quantile_disc(wall_time_ms, 0.5) AS p50_wall_ms,
           quantile_disc(wall_time_ms, 0.95) AS p95_wall_ms,
           quantile_disc(wall_time_ms, 0.99) AS p99_wall_ms,
           quantile_disc(peak_user_memory_bytes, 0.5) AS p50_mem_bytes,
           quantile_disc(peak_user_memory_bytes, 0.95) AS p95_mem_bytes,
           quantile_disc(peak_user_memory_bytes, 0.99) AS p99_mem_bytes,
           quantile_disc(queued_time_ms, 0.95) AS p95_queued_ms,
           count(*) FILTER (queued_time_ms > 1000) AS queries_queued_over_1s,
           count(*) FILTER (queued_time_ms > 10000) AS queries_queued_over_10s,
           min(create_time) AS first_seen_ts, max(create_time) AS last_seen_ts
    FROM runs JOIN completed_queries ON create_time >= start AND logged_at < run_time
    GROUP BY ALL
)
SELECT * EXCLUDE (record_id) FROM days JOIN direct_identities USING (user_email)
