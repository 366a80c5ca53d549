SELECT id, email FROM store_order WHERE status = 'CREATED'
