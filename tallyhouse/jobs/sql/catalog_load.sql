WITH turns AS (SELECT upload_id, row_number() OVER (ORDER BY uploaded_at, upload_id) AS turn FROM catalog_upload)
SELECT * FROM {{_upload_verdicts}}
