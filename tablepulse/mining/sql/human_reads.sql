-- The distinct reads of people.
-- uses: table_uses, login_types
SELECT query_id, create_time, login, node
FROM table_uses JOIN login_types ON login = user_email
WHERE NOT is_output AND user_type = 'human'
