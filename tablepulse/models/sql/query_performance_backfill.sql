-- The performance model after its first run.
-- uses: performance_per_run
SELECT * EXCLUDE (state, run_time) FROM performance_per_run WHERE state = 'backfill'
