-- The costliest statement patterns of each resource group.
-- uses: single_queries
WITH patterns AS (
    SELECT resource_group_id,
           lower(query_text)
               .regexp_replace('''[^'']*''', '?', 'g')
               .regexp_replace('[0-9]+', '?', 'g')
               .regexp_replace('[ \t\r\n]+', ' ', 'g')
               .regexp_replace('\?[?, ]*\?', '?', 'g')
               .trim(' ') AS pattern,
           count(*) AS query_count, count(DISTINCT user_email) AS unique_users,
           coalesce(sum(cpu_time_ms), 0)::BIGINT AS sum_cpu_ms,
           coalesce(sum(total_bytes), 0)::BIGINT AS sum_bytes_scanned
    FROM single_queries WHERE query_text IS NOT NULL GROUP BY 1, 2
)
SELECT resource_group_id,
       row_number() OVER (PARTITION BY resource_group_id ORDER BY sum_cpu_ms DESC, pattern)
           AS cost_rank,
       * EXCLUDE (resource_group_id)
FROM patterns
QUALIFY cost_rank <= 50
