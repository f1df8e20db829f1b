, known AS (
    SELECT DISTINCT 'store_id' AS key_type, store_id AS key_value FROM clean_stores WHERE store_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'product_id', product_id FROM clean_inventory WHERE product_id IS NOT NULL
),
used AS (
    SELECT 'store_id' AS key_type, store_id AS key_value, count(*) AS sales_rows FROM clean_sales GROUP BY store_id
    UNION ALL SELECT 'product_id', product_id, count(*) FROM clean_sales GROUP BY product_id
),
orphans AS (
    SELECT * FROM used u WHERE key_value IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM known k WHERE k.key_type = u.key_type AND k.key_value = u.key_value)
)
SELECT o.key_type, o.key_value, k.key_value AS suggested_key, o.sales_rows
FROM orphans o LEFT JOIN known k
  ON o.key_type = k.key_type
 AND replace(upper(trim(o.key_value, E' \t\n\r')), 'O', '0') = replace(upper(trim(k.key_value, E' \t\n\r')), 'O', '0')
