WITH RECURSIVE tie AS MATERIALIZED (
    SELECT DISTINCT lower(email) AS email, lower(customer_wallet) AS wallet
    FROM store_order o LEFT JOIN escrow e ON e.order_id = o.id
),
neighbour AS MATERIALIZED (SELECT DISTINCT a.wallet, b.wallet AS other FROM tie a JOIN tie b USING (email)),
reach(wallet, other) AS (
    SELECT wallet, other FROM neighbour
    UNION
    SELECT r.wallet, n.other FROM reach r JOIN neighbour n ON n.wallet = r.other
),
member AS (
    SELECT email, wallet, coalesce('wallet ' || min(root) OVER (PARTITION BY email), 'alone ' || email) AS label
    FROM tie LEFT JOIN (SELECT wallet, min(other) AS root FROM reach GROUP BY wallet) USING (wallet)
)
SELECT DISTINCT email, min(email) OVER linked AS group_email, count(DISTINCT email) OVER linked AS group_size,
       count(DISTINCT wallet) OVER linked AS group_wallets
FROM member
WINDOW linked AS (PARTITION BY label)
