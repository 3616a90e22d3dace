-- Each day's median latency against the four weeks before.
-- uses: single_queries
WITH days AS (
    SELECT resource_group_id, create_time::DATE AS date, count(*) AS query_count,
           quantile_disc(wall_time_ms, 0.5) AS median_wall_ms
    FROM single_queries WHERE query_state = 'FINISHED' AND wall_time_ms IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (
               SELECT if(count(*) >= 7, quantile_disc(median_wall_ms, 0.5), NULL) FROM days
               WHERE resource_group_id = d.resource_group_id AND d.date - date BETWEEN 1 AND 28
           ) AS baseline_ms
    FROM days d
)
SELECT *, (query_count >= 5 AND median_wall_ms > 2 * baseline_ms) IS TRUE AS is_regression
FROM compared
