-- From each table that a query reads to each other that it writes.
-- uses: table_uses
SELECT r.node AS source, w.node AS target, count(*) AS query_count,
       min(r.create_time) AS first_seen_ts, max(r.create_time) AS last_seen_ts
FROM table_uses r JOIN table_uses w USING (query_id)
WHERE NOT r.is_output AND w.is_output AND r.node <> w.node
GROUP BY ALL
