-- How late queries reach the log, per day.
-- uses: single_queries
SELECT create_time::DATE AS query_date, count(*) AS query_count,
       count(*) FILTER (logged_at > create_time + INTERVAL 1 HOUR) AS late_over_1h,
       count(*) FILTER (logged_at > create_time + INTERVAL 72 HOUR) AS late_over_3d,
       count(*) FILTER (logged_at > create_time + INTERVAL 168 HOUR) AS late_over_7d,
       count(*) FILTER (logged_at::DATE > create_time::DATE) AS logged_on_later_date,
       floor(max(epoch_us(logged_at) - epoch_us(create_time)) / 1e6)::BIGINT AS max_delay_seconds
FROM single_queries GROUP BY ALL
