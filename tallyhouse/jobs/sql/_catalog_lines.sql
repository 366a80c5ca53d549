-- Every uploaded line, with the faults that it has regardless of other uploads.
WITH line AS (
    SELECT upload_id, uploaded_at, (generate_subscripts(lines, 1) - 1)::INT AS line_no,
           string_split(unnest(lines), ',') AS fields
    FROM (SELECT *, string_split(content, chr(10)) AS lines FROM catalog_upload)
),
parsed AS (
    SELECT *, fields[1] AS categories, fields[2] AS name,
           CASE WHEN len(fields) = 3 THEN strip_accents(lower(fields[2])) END AS name_key,
           regexp_replace(fields[3], '^[\s\v]+|[\s\v]+$', '', 'g') AS written,
           CASE WHEN NOT regexp_matches(written, '(^|\D)_|_(\D|$)')
                 AND regexp_full_match(replace(written, '_', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(replace(written, '_', '') AS DOUBLE) END AS price
    FROM line
)
SELECT upload_id, uploaded_at, line_no, categories, name, name_key, price, CASE
    WHEN len(fields) <> 3 THEN format('Incorrect number of values on line {}.', line_no)
    WHEN price IS NULL OR price <= 0 OR NOT isfinite(price) THEN format('Incorrect price on line {}.', line_no)
    WHEN name_key IN (SELECT strip_accents(lower(p.name)) FROM product p)
      OR line_no > min(line_no) OVER (PARTITION BY upload_id, name_key) THEN 'Product ' || name || ' already exists.'
    WHEN length(name) > 256 OR regexp_matches(categories, '[^|]{257}')
        THEN format('Value too long on line {}.', line_no)
END AS message
FROM parsed
