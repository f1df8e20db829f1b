, k AS (SELECT product_id, count(*) AS n FROM clean_inventory WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
SELECT i.product_id, i.product_name, i.category, i.stock_on_hand, i.reorder_level, i.unit_cost, i.supplier,
       CAST(k.n AS BIGINT) AS key_rows
FROM clean_inventory i JOIN k ON i.product_id = k.product_id
