WITH call AS (SELECT receiver, kind, min(mined_at) AS made FROM {{_transactions}} GROUP BY receiver, kind),
stages(stage, opens, closes) AS (
    VALUES ('payment', 'create', 'pay'), ('pickup', 'pay', 'add_courier'), ('delivery', 'add_courier', 'payout'),
           ('whole', 'create', 'payout')
),
measured AS (
    SELECT strftime(created.made AT TIME ZONE 'UTC', '%Y-%m') AS month, stage, count(*) AS contracts,
           list_sort(list((epoch_us(b.made) - epoch_us(a.made)) // 1000000)) AS seconds
    FROM stages
    JOIN call a ON a.kind = opens
    JOIN call b ON b.kind = closes AND b.receiver = a.receiver AND b.made >= a.made
    JOIN call created ON created.kind = 'create' AND created.receiver = a.receiver
    GROUP BY month, stage
)
SELECT month, stage, contracts, seconds[(contracts + 1) // 2] AS median_seconds,
       seconds[(9 * contracts + 9) // 10] AS p90_seconds, seconds[-1] AS max_seconds
FROM measured
