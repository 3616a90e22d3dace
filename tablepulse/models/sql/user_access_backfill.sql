-- The user access model after its first run.
-- uses: access_states
SELECT * EXCLUDE (state) FROM access_states WHERE state = 'backfill'
