WITH RECURSIVE overall AS (SELECT count(DISTINCT order_id) AS all_baskets FROM productinorder),
held AS MATERIALIZED (SELECT DISTINCT order_id, product_id FROM productinorder),
occurrence(order_id, products, baskets) AS (
    SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM held
    UNION ALL
    SELECT o.order_id, list_append(products, product_id), count(*) OVER (PARTITION BY products, product_id)
    FROM occurrence o JOIN held h ON h.order_id = o.order_id AND product_id > products[-1], overall
    WHERE len(products) < 4 AND baskets >= 10 AND baskets * 1000 >= all_baskets
)
SELECT DISTINCT array_to_string(products, '|') AS product_ids, len(products)::INT AS set_size, baskets,
       baskets / all_baskets AS support
FROM occurrence, overall
WHERE len(products) > 1 AND baskets >= 10 AND baskets * 1000 >= all_baskets
