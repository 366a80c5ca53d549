SELECT *,
       (SELECT coalesce(max(id), 0) FROM product) + row_number() OVER (ORDER BY uploaded_at, upload_id, line_no) AS id
FROM {{_catalog_lines}}
WHERE upload_id IN (SELECT upload_id FROM {{catalog_load}} WHERE message IS NULL)
