SELECT
    m.email, m.forename, m.surname, m.request_id,
    CASE WHEN m.request_id IS NULL THEN m.user_id END AS stored_id,
    CASE WHEN m.request_id IS NULL THEN p.roles ELSE replace(r.route, 'register_', '') END AS roles
FROM {{user_directory_merge}} m
LEFT JOIN {{user_profiles}} p USING (user_id)
LEFT JOIN (SELECT DISTINCT request_id, route FROM api_request) r USING (request_id)
