WITH asked AS MATERIALIZED (
    SELECT request_id, strip_accents(lower(texts['name'])) AS n, strip_accents(lower(texts['category'])) AS c
    FROM {{_requests}}
    WHERE route = 'search'
),
terms AS (SELECT DISTINCT n, c FROM asked),
link AS MATERIALIZED {{_folded_links}},
folded AS MATERIALIZED (SELECT id, strip_accents(lower(name)) AS name FROM product),
by_name AS MATERIALIZED (
    SELECT n, id FROM (SELECT DISTINCT n FROM terms) JOIN folded ON name LIKE '%' || n || '%' ESCAPE '\'
),
found_product AS (
    SELECT n, c, id FROM terms JOIN by_name USING (n)
    UNION
    SELECT n, c, product_id FROM terms JOIN link ON category_name LIKE '%' || c || '%' ESCAPE '\' WHERE n IS NULL
    UNION
    SELECT NULL, NULL, id FROM product
),
found_category AS (
    SELECT n, c, category_id AS id
    FROM terms JOIN by_name USING (n) JOIN link ON link.product_id = by_name.id
    WHERE category_name LIKE concat('%', c, '%') ESCAPE '\'
    UNION
    SELECT n, c, id
    FROM terms, category
    WHERE n IS NULL AND strip_accents(lower(name))
        LIKE concat('%', c, CASE WHEN (length(c) - length(rtrim(c, '\'))) % 2 = 1 THEN '\' END) ESCAPE '\'
)
SELECT request_id, coalesce(p.found, 0) AS product_count, coalesce(k.found, 0) AS category_count,
       p.lowest AS first_product_id, k.lowest AS first_category_id
FROM asked a
LEFT JOIN (SELECT n, c, count(*) AS found, min(id) AS lowest FROM found_product GROUP BY n, c) p
    ON a.n IS NOT DISTINCT FROM p.n AND a.c IS NOT DISTINCT FROM p.c
LEFT JOIN (SELECT n, c, count(*) AS found, min(id) AS lowest FROM found_category GROUP BY n, c) k
    ON a.n IS NOT DISTINCT FROM k.n AND a.c IS NOT DISTINCT FROM k.c
