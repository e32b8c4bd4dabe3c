-- Profile and sorted role names of every account.
WITH r AS (
  SELECT ur.user_id, list_sort(list(DISTINCT ro.name)) AS roles
  FROM user_roles ur JOIN roles ro ON ro.role_id = ur.role_id GROUP BY 1)
SELECT a.user_id, a.email, a.forename, a.surname, COALESCE(r.roles, []::VARCHAR[]) AS roles
FROM accounts a LEFT JOIN r USING (user_id)
