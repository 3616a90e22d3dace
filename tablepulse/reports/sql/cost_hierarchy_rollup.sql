-- Scanned bytes at every level of the organization.
-- uses: user_access_backfill
WITH paths AS (
    SELECT *, string_split(coalesce(cost_center_hierarchy, '(unassigned)'), '/') AS segments
    FROM user_access_backfill
), units AS (
    SELECT array_to_string(segments[:depth], '/') AS org_path, depth::INT AS depth,
           if(depth > 1, array_to_string(segments[:depth - 1], '/'), NULL) AS parent_path,
           sum(bytes_scanned)::BIGINT AS bytes_scanned, count(DISTINCT user_email) AS login_count,
           count(DISTINCT (catalog_name, schema_name, table_name)) AS table_count
    FROM (SELECT *, generate_subscripts(segments, 1) AS depth FROM paths)
    GROUP BY ALL
)
SELECT unit.*, unit.bytes_scanned / nullif(
           coalesce(parent.bytes_scanned, (SELECT sum(bytes_scanned) FROM paths)), 0
       ) AS share_of_parent
FROM units unit LEFT JOIN units parent ON parent.org_path = unit.parent_path
