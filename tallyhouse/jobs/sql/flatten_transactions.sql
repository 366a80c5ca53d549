SELECT block_number, tx_index, mined_at, tx.sender, tx.receiver, tx.wei, tx.kind, tx.party
FROM (
    SELECT block_number, (generate_subscripts(transactions, 1) - 1)::INT AS tx_index, mined_at,
           unnest(transactions) AS tx
    FROM (SELECT DISTINCT ON (block_number) * FROM chain_block)
)
