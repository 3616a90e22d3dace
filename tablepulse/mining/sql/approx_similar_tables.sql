-- All pairs of tables whose audiences are at least half the same.
-- uses: human_reads
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS size
    FROM (SELECT DISTINCT node, login FROM human_reads)
    QUALIFY size >= 5
), pairs AS (
    SELECT a.node, b.node AS partner, a.size + b.size AS sizes, count(*) AS shared_users
    FROM audiences a JOIN audiences b USING (login) WHERE a.node < b.node GROUP BY ALL
)
SELECT node.*, partner.catalog_name AS partner_catalog, partner.schema_name AS partner_schema,
       partner.table_name AS partner_table, shared_users,
       shared_users / (sizes - shared_users) AS similarity
FROM pairs WHERE similarity >= 0.5
