SELECT * FROM {{product_statistics}}
