, conflicts AS (
    SELECT product_id FROM clean_inventory WHERE product_id IS NOT NULL GROUP BY product_id
    HAVING count(*) > 1 AND count(DISTINCT stock_on_hand) + max(CASE WHEN stock_on_hand IS NULL THEN 1 ELSE 0 END) > 1
)
SELECT product_id, product_name, stock_on_hand, reorder_level,
       product_id IN (SELECT product_id FROM conflicts) AS provisional
FROM acc_product
WHERE stock_on_hand IS NOT NULL AND reorder_level IS NOT NULL AND stock_on_hand <= reorder_level
ORDER BY stock_on_hand, product_id
