SELECT 'stg_store' AS tbl, CAST(count(*) AS BIGINT) AS row_count FROM clean_stores
UNION ALL SELECT 'stg_product', CAST(count(*) AS BIGINT) FROM clean_inventory
UNION ALL SELECT 'stg_sales', CAST(count(*) AS BIGINT) FROM clean_sales
UNION ALL SELECT 'dim_store', CAST(count(*) AS BIGINT) FROM acc_store
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM acc_product
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact
