SELECT search_no, p.id, p.name, p.price, coalesce(array_to_string(p.categories, '|'), '') AS categories
FROM {{_example_searches}}, {{_product_listing}} p
WHERE CASE
    WHEN name_term IS NOT NULL THEN strip_accents(lower(p.name)) LIKE '%' || name_term || '%' ESCAPE '\'
    WHEN category_term IS NOT NULL THEN p.id IN (
        SELECT product_id FROM {{_folded_links}} WHERE category_name LIKE '%' || category_term || '%' ESCAPE '\')
    ELSE true
END
