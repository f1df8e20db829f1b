SELECT CAST(count(*) AS BIGINT) AS excluded_rows
FROM clean_sales s
WHERE (s.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = s.store_id))
   OR (s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = s.product_id))
