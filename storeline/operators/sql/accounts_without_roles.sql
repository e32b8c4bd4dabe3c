-- Accounts without any role link.
SELECT user_id, email FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM user_roles ur WHERE ur.user_id = a.user_id)
