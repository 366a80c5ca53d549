WITH RECURSIVE tx AS {{_transactions}},
step AS MATERIALIZED (
    SELECT DISTINCT sender, receiver FROM tx
    WHERE kind = 'transfer' AND wei > 0 AND sender IS NOT NULL AND receiver IS NOT NULL
),
reached(address, hops, source) USING KEY (address) AS (
    SELECT DISTINCT receiver, 0, receiver FROM tx WHERE kind = 'issue' AND receiver IS NOT NULL
    UNION ALL
    SELECT receiver, min(hops) + 1, min(source)
    FROM reached JOIN step ON sender = address
    WHERE receiver NOT IN (SELECT address FROM recurring.reached)
    GROUP BY receiver
)
SELECT address, hops, source
FROM reached FULL JOIN (SELECT sender AS address FROM step UNION SELECT receiver FROM step) USING (address)
