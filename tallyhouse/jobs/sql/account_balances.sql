WITH tx AS {{_transactions}},
released AS (
    SELECT lower(o.address) AS contract, e.*
    FROM escrow e JOIN store_order o ON o.id = e.order_id
    WHERE lower(o.address) IN (SELECT receiver FROM tx WHERE kind = 'payout')
),
move AS (
    SELECT sender, receiver, wei FROM tx
    UNION ALL
    SELECT contract, lower(owner_wallet), amount::HUGEINT * 80 // 100 FROM released
    UNION ALL
    SELECT contract, lower(courier_wallet), amount::HUGEINT * 20 // 100 FROM released WHERE courier_wallet IS NOT NULL
),
balance AS (
    SELECT address, sum(wei) AS total
    FROM (SELECT receiver AS address, wei FROM move UNION ALL SELECT sender, -wei FROM move)
    WHERE address IS NOT NULL
    GROUP BY address
)
SELECT address, total::DECIMAL(38, 0) AS wei, total::DECIMAL(38, 0) * 0.000000000000000001 AS ether FROM balance
