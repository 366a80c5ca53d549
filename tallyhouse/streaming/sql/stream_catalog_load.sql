WITH turns AS (SELECT upload_id, upload_id AS turn FROM catalog_upload)
SELECT upload_id, message, products_added,
       ((SELECT count(*) FROM product) + sum(products_added) OVER (ORDER BY upload_id))::BIGINT AS catalog_size
FROM {{_upload_verdicts}}
