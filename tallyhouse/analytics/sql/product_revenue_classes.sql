WITH ranked AS (
    SELECT product_id, revenue, row_number() OVER best_first AS position, sum(revenue) OVER () AS overall,
           coalesce(sum(revenue) OVER (best_first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM (SELECT product_id, price * sold AS revenue FROM {{_sold_products}} JOIN product ON id = product_id)
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, position, revenue, (earlier + revenue) / overall AS cumulative_share,
       CASE WHEN earlier / overall < 0.8 THEN 'A' WHEN earlier / overall < 0.95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
