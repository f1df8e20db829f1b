SELECT transaction_id, txn_date, store_id, product_id, quantity, unit_price,
       quantity IS NULL AS missing_quantity, unit_price IS NULL AS missing_price
FROM fact WHERE quantity IS NULL OR unit_price IS NULL
