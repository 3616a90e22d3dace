-- People's queries per team and table.
-- uses: user_access_backfill
SELECT cost_center, catalog_name, schema_name, table_name, sum(query_count)::BIGINT AS queries
FROM user_access_backfill WHERE user_type = 'human' GROUP BY ALL
