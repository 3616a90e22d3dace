-- Each table's use, existence and people after a backfill and the next day's update.
-- uses: table_access_facts, listed_tables, identity_resolution
WITH first_facts AS (
    FROM table_access_facts
    WHERE create_time >= '2025-01-01 06:00' AND logged_at < '2025-06-30 06:00'
), visible AS (
    FROM table_access_facts WHERE logged_at < '2025-07-01 06:00'
), entered AS (
    SELECT catalog_name, schema_name, table_name, entered_on,
           count(DISTINCT query_id) AS total_query_count
    FROM (
        SELECT DATE '2025-06-30' AS entered_on, * FROM first_facts
        UNION ALL
        SELECT DATE '2025-07-01', * FROM visible WHERE create_time >= '2025-06-24 06:00'
    )
    GROUP BY catalog_name, schema_name, table_name, entered_on
    QUALIFY entered_on = min(entered_on) OVER (PARTITION BY catalog_name, schema_name, table_name)
), checked AS (
    SELECT e.*, max(l.listed_on) AS last_found
    FROM entered e
    LEFT JOIN listed_tables l
      ON [lower(e.catalog_name), lower(e.schema_name), lower(e.table_name)]
         = [l.catalog_name, l.schema_name, l.table_name]
     AND l.listed_on BETWEEN e.entered_on AND '2025-07-01'
     AND l.catalog_name IN ('lakehouse', 'warehouse')
    GROUP BY ALL
), people AS (
    SELECT catalog_name, schema_name, table_name, count(DISTINCT query_id) AS human_queries,
           count(DISTINCT cost_center) AS team_count
    FROM (
        FROM first_facts
        UNION ALL
        FROM visible
        WHERE create_time > (SELECT coalesce(max(create_time), '2025-01-02 06:00') FROM first_facts)
    )
    LEFT JOIN identity_resolution ON user_email = lower(usr)
    WHERE coalesce(user_type, 'human') = 'human'
    GROUP BY ALL
)
SELECT catalog_name, schema_name, table_name, total_query_count,
       CASE WHEN DATE '2025-07-01' - last_accessed <= 30 THEN 'active'
            WHEN DATE '2025-07-01' - last_accessed <= 90 THEN 'low_usage'
            WHEN DATE '2025-07-01' - last_accessed <= 180 THEN 'unused'
            ELSE 'stale' END AS usage_status,
       last_found IS NOT DISTINCT FROM DATE '2025-07-01' AS table_exists,
       CASE WHEN catalog_name IN ('lakehouse', 'warehouse') AND NOT table_exists
            THEN coalesce(last_found + 1, entered_on)
       END AS removed_at,
       coalesce(human_queries, 0) AS human_queries, coalesce(team_count, 0) AS team_count
FROM checked
JOIN (
    SELECT catalog_name, schema_name, table_name, max(query_date) AS last_accessed
    FROM (FROM first_facts UNION ALL FROM visible WHERE create_time >= '2025-06-24 06:00')
    GROUP BY ALL
) USING (catalog_name, schema_name, table_name)
LEFT JOIN people USING (catalog_name, schema_name, table_name)
