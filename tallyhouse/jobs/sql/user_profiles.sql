SELECT u.id AS user_id, forename, surname, email, coalesce(string_agg(DISTINCT role, '|' ORDER BY role), '') AS roles
FROM app_user u
LEFT JOIN userrole k ON k.user_id = u.id
LEFT JOIN (VALUES (1, 'customer'), (2, 'courier'), (3, 'owner')) names(role_code, role) USING (role_code)
GROUP BY ALL
