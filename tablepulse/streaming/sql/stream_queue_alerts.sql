-- The hours, starting every quarter, in which a queue backed up.
-- uses: single_queries
SELECT resource_group_id,
       time_bucket(INTERVAL 15 MINUTE, create_time) - to_minutes(back) AS span_start,
       count(*) AS query_count, count(*) FILTER (queued_time_ms > 10000) AS queries_queued_over_10s,
       max(queued_time_ms) AS max_queued_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM single_queries)
GROUP BY ALL
HAVING queries_queued_over_10s >= 3 AND 5 * queries_queued_over_10s >= query_count
