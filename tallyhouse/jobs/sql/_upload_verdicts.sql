-- Loads the uploads one by one, in the order of the caller's table `turns`.
WITH RECURSIVE line AS MATERIALIZED (SELECT * FROM {{_catalog_lines}} JOIN turns USING (upload_id)),
sound AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY turn) AS step, turn, list(name_key) AS names
    FROM line GROUP BY turn HAVING count(message) = 0
),
progress(step, turn, loads, taken) AS (
    SELECT 0::BIGINT, 0::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT s.step, s.turn, NOT list_has_any(taken, names), if(list_has_any(taken, names), taken, taken || names)
    FROM progress p JOIN sound s ON s.step = p.step + 1
),
judged AS (
    SELECT line.*, CASE WHEN earlier.turn < line.turn AND coalesce(line.message, '') NOT LIKE 'Incorrect%'
                        THEN 'Product ' || line.name || ' already exists.' ELSE line.message END AS fault
    FROM line
    LEFT JOIN (SELECT name_key, turn FROM line JOIN progress USING (turn) WHERE loads) earlier USING (name_key)
)
SELECT upload_id,
       if(count(line_no) = 0, 'Field file is missing.', arg_min(fault, line_no)) AS message,
       if(count(fault) = 0, count(line_no), 0) AS products_added,
       if(count(fault) = 0, coalesce(sum(len(string_split(categories, '|'))), 0), 0)::BIGINT AS links_added
FROM catalog_upload LEFT JOIN judged USING (upload_id)
GROUP BY upload_id
