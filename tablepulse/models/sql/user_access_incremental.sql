-- The user access model after three weekly runs.
-- uses: access_states
SELECT * EXCLUDE (state) FROM access_states WHERE state = 'weekly'
