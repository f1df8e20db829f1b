SELECT f.*, s.store_name, s.city, s.region, p.product_name, p.category, p.unit_cost, p.supplier,
    CASE WHEN NOT f.flag_negative_quantity THEN CAST(f.quantity * f.unit_price AS DECIMAL(38, 2)) END AS line_revenue
FROM fact f JOIN acc_store s ON f.store_id = s.store_id JOIN acc_product p ON f.product_id = p.product_id
