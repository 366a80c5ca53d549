SELECT name, 0::BIGINT AS delivered
FROM category
WHERE name NOT IN (SELECT name FROM {{_category_paths}} WHERE status = 'COMPLETE')
