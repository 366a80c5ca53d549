SELECT upload_id, line_no, message,
       CASE WHEN message IS NULL THEN categories END AS categories,
       CASE WHEN message IS NULL THEN name END AS name,
       CASE WHEN message IS NULL THEN price END AS price
FROM {{_catalog_lines}}
