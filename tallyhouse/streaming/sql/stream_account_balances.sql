SELECT address, sum(if(address = sender, wei, 0))::DECIMAL(38, 0) AS sent_wei,
       sum(if(address = receiver, wei, 0))::DECIMAL(38, 0) AS received_wei, received_wei - sent_wei AS balance_wei,
       count(*) AS tx_count, max(block_number) AS last_block
FROM (SELECT *, unnest(list_distinct([sender, receiver])) AS address FROM {{_transactions}})
GROUP BY address
