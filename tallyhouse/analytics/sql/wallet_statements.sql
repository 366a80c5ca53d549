WITH tx AS (SELECT *, (mined_at AT TIME ZONE 'UTC')::DATE AS statement_date FROM {{_transactions}} WHERE wei <> 0)
SELECT address, statement_date, sum(credit)::DECIMAL(38, 0) AS credits, sum(debit)::DECIMAL(38, 0) AS debits,
       sum(sum(credit - debit)) OVER (PARTITION BY address ORDER BY statement_date)::DECIMAL(38, 0) AS closing_wei
FROM (
    SELECT receiver AS address, statement_date, wei AS credit, 0 AS debit FROM tx
    UNION ALL
    SELECT sender, statement_date, 0, wei FROM tx
)
WHERE address IS NOT NULL
GROUP BY address, statement_date
