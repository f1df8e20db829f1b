SELECT s.source_file, s.line_number, s.transaction_id, s.product_id
FROM clean_sales s LEFT JOIN dim_product d ON s.product_id = d.product_id
WHERE d.product_id IS NULL
