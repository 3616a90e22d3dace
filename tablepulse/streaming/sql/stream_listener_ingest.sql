-- Deliveries and distinct queries per day and state; invalid deliveries have neither.
-- uses: valid_deliveries
SELECT create_time::DATE AS event_date, query_state, count(*) AS delivery_count,
       count(DISTINCT query_id) AS query_count
FROM listener_events LEFT JOIN valid_deliveries USING (delivery_id)
GROUP BY ALL
