-- Each item's two fields, converted to integers of any size and written as digits.
WITH item AS (
    SELECT request_id, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS item
    FROM (SELECT request_id, doc -> '$.requests[*]' AS items FROM {{_requests}} WHERE route = 'order')
),
converted AS (
    SELECT request_id, position, field, sent IS NULL OR sent::VARCHAR = '""' AS missing, CASE
        WHEN json_type(sent) = 'BOOLEAN' THEN sent::BOOLEAN::INT::VARCHAR
        WHEN json_type(sent) IN ('BIGINT', 'UBIGINT') THEN sent::VARCHAR
        WHEN json_type(sent) = 'DOUBLE' THEN printf('%.0f', trunc(sent::DOUBLE))
        WHEN json_type(sent) = 'VARCHAR' AND regexp_full_match(sent ->> '$', '[\s\v]*[+-]?\d+(_\d+)*[\s\v]*')
            THEN regexp_replace(sent ->> '$', '[\s\v_+]', '', 'g')
    END AS digits
    FROM (SELECT *, item -> field AS sent FROM item, (VALUES ('$.id'), ('$.quantity')) fields(field))
)
SELECT request_id, position, try_cast(i.digits AS BIGINT) AS product_id, try_cast(q.digits AS BIGINT) AS quantity,
       i.missing AS id_missing, q.missing AS quantity_missing,
       coalesce(regexp_matches(i.digits, '^0*[1-9]'), false) AS id_positive
FROM converted i JOIN converted q USING (request_id, position)
WHERE i.field = '$.id' AND q.field = '$.quantity'
