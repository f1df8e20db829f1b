SELECT 'store_id' AS key_type, store_id AS key_value FROM (
    SELECT DISTINCT store_id FROM clean_sales WHERE store_id IS NOT NULL
    EXCEPT SELECT store_id FROM clean_stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'product_id', product_id FROM (
    SELECT DISTINCT product_id FROM clean_sales WHERE product_id IS NOT NULL
    EXCEPT SELECT product_id FROM clean_inventory WHERE product_id IS NOT NULL)
