-- Email syntax validity and case-insensitive collisions.
SELECT user_id, email,
       COALESCE(regexp_full_match(email, '[^@\s]+@([\p{L}0-9-]+\.)+\p{L}{2,}'), false) AS valid,
       COUNT(*) OVER (PARTITION BY lower(email)) > 1 AS collides
FROM accounts
