-- Logins that match nobody, or different people in the two models.
-- uses: identity_resolution, direct_identities, single_queries
SELECT user_email,
       CASE WHEN coalesce(f.record_id, s.record_id) IS NULL THEN 'unmatched'
            WHEN s.record_id IS NULL THEN 'full_only' WHEN f.record_id IS NULL THEN 'short_only'
            ELSE 'different' END AS gap,
       f.record_id AS full_record_id, s.record_id AS short_record_id,
       count(*) AS query_count, max(create_time) AS last_seen_ts
FROM identity_resolution f
JOIN direct_identities s USING (user_email)
JOIN single_queries USING (user_email)
WHERE f.user_type = 'human' AND (f.record_id = s.record_id) IS NOT TRUE
GROUP BY ALL
