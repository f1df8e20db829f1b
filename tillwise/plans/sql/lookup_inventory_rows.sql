SELECT product_id, product_name, category, stock_on_hand, reorder_level, unit_cost, supplier
FROM inventory
WHERE product_id IN (SELECT product_id FROM inventory GROUP BY product_id HAVING count(*) > 1)
