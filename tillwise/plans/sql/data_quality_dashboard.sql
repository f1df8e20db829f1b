SELECT 'negative_quantity' AS issue, transaction_id AS item_id FROM fact WHERE flag_negative_quantity
UNION ALL
SELECT 'incomplete', transaction_id FROM fact WHERE quantity IS NULL OR unit_price IS NULL
UNION ALL
SELECT 'low_stock', product_id FROM acc_product
WHERE stock_on_hand IS NOT NULL AND reorder_level IS NOT NULL AND stock_on_hand <= reorder_level
