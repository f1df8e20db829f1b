SELECT 'dim_store' AS table_name, store_id AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM dim_store GROUP BY store_id HAVING store_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_product', product_id, CAST(count(*) AS BIGINT)
FROM dim_product GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_sales', transaction_id, CAST(count(*) AS BIGINT)
FROM clean_sales GROUP BY transaction_id HAVING transaction_id IS NULL OR count(*) > 1
