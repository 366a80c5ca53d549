SELECT * REPLACE (lower(sender) AS sender, lower(receiver) AS receiver, lower(party) AS party,
                  coalesce(wei, 0)::HUGEINT AS wei)
FROM {{flatten_transactions}}
