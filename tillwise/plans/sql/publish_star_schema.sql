SELECT 'dim_store' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM acc_store
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM acc_product
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact
