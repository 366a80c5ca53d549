WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own, count(DISTINCT order_id) OVER () AS all_baskets
    FROM (SELECT DISTINCT order_id, product_id FROM productinorder)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, baskets / a.own AS confidence_ab,
       baskets / b.own AS confidence_ba, baskets * a.all_baskets / (a.own * b.own) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own, b.own, a.all_baskets
HAVING baskets >= 3
