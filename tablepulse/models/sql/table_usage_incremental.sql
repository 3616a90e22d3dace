-- The table usage model after three weekly runs.
-- uses: usage_states
SELECT * EXCLUDE (state) FROM usage_states WHERE state = 'weekly'
