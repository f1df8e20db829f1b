SELECT source_file, line_number, 'store_id' AS fk_column, transaction_id, store_id AS key_value
FROM clean_sales
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)
UNION ALL
SELECT source_file, line_number, 'product_id', transaction_id, product_id
FROM clean_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
