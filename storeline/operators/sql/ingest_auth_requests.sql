-- The account log landed once per seq.
SELECT seq, any_value(ts) AS ts, any_value(email) AS email, any_value(action) AS action,
       any_value(body) AS body, CAST(COUNT(*) AS INTEGER) AS copies,
       COALESCE(json_valid(any_value(body)) AND json_type(any_value(body)) = 'OBJECT', false) AS body_ok
FROM auth_requests GROUP BY seq
