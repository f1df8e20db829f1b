SELECT product_id, product_name, category, stock_on_hand, reorder_level, unit_cost, supplier FROM dim_product
