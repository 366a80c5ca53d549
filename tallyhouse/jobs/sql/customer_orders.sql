SELECT * FROM store_order WHERE strip_accents(lower(email)) = 'purchasing@wholesale.example'
