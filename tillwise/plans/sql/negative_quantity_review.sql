SELECT transaction_id, txn_date, store_id, product_id, quantity
FROM fact WHERE flag_negative_quantity
ORDER BY txn_date, transaction_id
