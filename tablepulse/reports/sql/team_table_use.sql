-- What each known team's people did with each table.
-- uses: user_access_backfill
SELECT cost_center, catalog_name, schema_name, table_name, sum(query_count)::BIGINT AS queries,
       sum(write_count)::BIGINT AS writes, count(DISTINCT user_email) AS logins,
       max(last_accessed) AS latest
FROM user_access_backfill WHERE user_type = 'human' AND cost_center IS NOT NULL
GROUP BY ALL
