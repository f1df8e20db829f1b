SELECT product_id, product_name, stock_on_hand, reorder_level
FROM acc_product
WHERE stock_on_hand IS NOT NULL AND reorder_level IS NOT NULL AND stock_on_hand <= reorder_level
ORDER BY stock_on_hand, product_id
