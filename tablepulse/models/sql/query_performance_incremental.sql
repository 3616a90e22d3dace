-- The performance model after three daily runs: each key as last built.
-- uses: performance_per_run
SELECT * EXCLUDE (state, run_time) FROM performance_per_run
WHERE state IN ('first', 'by_key')
QUALIFY run_time = max(run_time) OVER (PARTITION BY date, user_email, source, resource_group_id)
