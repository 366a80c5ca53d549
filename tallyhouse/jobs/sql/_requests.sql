-- Each request once. `doc` is its body if that is a JSON object, and `texts` maps its non-empty string fields.
SELECT *, map_from_entries([
    (field, doc ->> field)
    FOR field IN ['name', 'category', 'address', 'forename', 'surname', 'email', 'password']
    IF json_type(doc -> field) = 'VARCHAR' AND (doc ->> field) <> ''
]) AS texts
FROM (
    SELECT DISTINCT request_id, ts, logged_at, route, email,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc
    FROM api_request
)
