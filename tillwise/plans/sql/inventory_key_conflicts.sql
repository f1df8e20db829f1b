, rep AS (
    SELECT * FROM clean_inventory
    WHERE product_id IN (SELECT product_id FROM clean_inventory WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
),
cols(product_id, column_name, value_count) AS (
    SELECT product_id, 'product_name', count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) FROM rep GROUP BY product_id
    UNION ALL SELECT product_id, 'category', count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FROM rep GROUP BY product_id
    UNION ALL SELECT product_id, 'stock_on_hand', count(DISTINCT stock_on_hand) + max(CASE WHEN stock_on_hand IS NULL THEN 1 ELSE 0 END) FROM rep GROUP BY product_id
    UNION ALL SELECT product_id, 'reorder_level', count(DISTINCT reorder_level) + max(CASE WHEN reorder_level IS NULL THEN 1 ELSE 0 END) FROM rep GROUP BY product_id
    UNION ALL SELECT product_id, 'unit_cost', count(DISTINCT unit_cost) + max(CASE WHEN unit_cost IS NULL THEN 1 ELSE 0 END) FROM rep GROUP BY product_id
    UNION ALL SELECT product_id, 'supplier', count(DISTINCT supplier) + max(CASE WHEN supplier IS NULL THEN 1 ELSE 0 END) FROM rep GROUP BY product_id
)
SELECT product_id, column_name, CAST(value_count AS BIGINT) AS value_count FROM cols WHERE value_count > 1
