SELECT name, status, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count
FROM {{_category_paths}}
GROUP BY name, status
