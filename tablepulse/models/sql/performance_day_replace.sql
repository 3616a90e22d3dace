-- The performance model after three daily runs: each date as last built.
-- uses: performance_per_run
SELECT * EXCLUDE (state, run_time) FROM performance_per_run
WHERE state IN ('first', 'by_day')
QUALIFY run_time = max(run_time) OVER (PARTITION BY date)
