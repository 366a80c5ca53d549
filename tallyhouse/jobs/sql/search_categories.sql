SELECT search_no, c.id, c.name
FROM {{_example_searches}}, category c
WHERE CASE
    WHEN name_term IS NULL THEN strip_accents(lower(c.name)) LIKE concat('%', category_term) ESCAPE '\'
    ELSE strip_accents(lower(c.name)) LIKE concat('%', category_term, '%') ESCAPE '\' AND c.id IN (
        SELECT category_id FROM {{_folded_links}} WHERE product_name LIKE '%' || name_term || '%' ESCAPE '\')
END
