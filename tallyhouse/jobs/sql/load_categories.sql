SELECT category_id AS id, arg_min(name, position) AS name, arg_min(upload_id, position) AS upload_id,
       count(*) AS mentions
FROM {{_category_mentions}}
WHERE stored_id IS NULL
GROUP BY category_id
