-- The table usage model after its first run.
-- uses: usage_states
SELECT * EXCLUDE (state) FROM usage_states WHERE state = 'backfill'
