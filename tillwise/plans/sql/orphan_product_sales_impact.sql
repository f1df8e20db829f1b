SELECT product_id, CAST(count(*) AS BIGINT) AS sales_rows, CAST(count(DISTINCT store_id) AS BIGINT) AS stores,
       CAST(coalesce(sum(CASE WHEN NOT flag_negative_quantity AND quantity IS NOT NULL AND unit_price IS NOT NULL
                              THEN quantity * unit_price END), 0) AS DECIMAL(38,2)) AS blocked_revenue
FROM clean_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
GROUP BY product_id
