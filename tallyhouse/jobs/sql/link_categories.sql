SELECT (SELECT coalesce(max(id), 0) FROM productcategory) + position AS id, product_id, category_id
FROM {{_category_mentions}}
