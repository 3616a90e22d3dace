-- Scanned bytes per team and per login.
-- uses: user_access_backfill
SELECT level, cost_center, if(level = 'user', user_email, NULL) AS user_email,
       sum(bytes_scanned)::BIGINT AS bytes_scanned, sum(rows_scanned)::BIGINT AS rows_scanned,
       count(DISTINCT (catalog_name, schema_name, table_name)) AS table_count,
       sum(bytes_scanned) / (SELECT nullif(sum(bytes_scanned), 0) FROM user_access_backfill)
           AS bytes_share
FROM (SELECT *, unnest(['user', 'team']) AS level FROM user_access_backfill)
GROUP BY 1, 2, 3
