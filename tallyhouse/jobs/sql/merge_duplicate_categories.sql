SELECT product_id, survivor.id AS category_id, survivor.name, min(k.id) AS link_id, count(*) AS links_merged
FROM productcategory k
JOIN (SELECT id, min(id) OVER (PARTITION BY strip_accents(lower(name))) AS lowest FROM category) c
    ON c.id = k.category_id
JOIN category survivor ON survivor.id = c.lowest
GROUP BY product_id, survivor.id, survivor.name
