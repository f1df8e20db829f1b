, v(table_name, column_name, violation, n) AS (
    SELECT 'dim_store', 'store_id', 'null', count(*) FILTER (WHERE store_id IS NULL) FROM dim_store
    UNION ALL SELECT 'dim_store', 'store_name', 'null', count(*) FILTER (WHERE store_name IS NULL) FROM dim_store
    UNION ALL SELECT 'dim_store', 'store_id', 'too_long', count(*) FILTER (WHERE length(store_id) > 10) FROM dim_store
    UNION ALL SELECT 'dim_store', 'store_name', 'too_long', count(*) FILTER (WHERE length(store_name) > 100) FROM dim_store
    UNION ALL SELECT 'dim_store', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 50) FROM dim_store
    UNION ALL SELECT 'dim_store', 'region', 'too_long', count(*) FILTER (WHERE length(region) > 50) FROM dim_store
    UNION ALL SELECT 'dim_product', 'product_id', 'null', count(*) FILTER (WHERE product_id IS NULL) FROM dim_product
    UNION ALL SELECT 'dim_product', 'product_id', 'too_long', count(*) FILTER (WHERE length(product_id) > 10) FROM dim_product
    UNION ALL SELECT 'dim_product', 'product_name', 'too_long', count(*) FILTER (WHERE length(product_name) > 150) FROM dim_product
    UNION ALL SELECT 'dim_product', 'category', 'too_long', count(*) FILTER (WHERE length(category) > 50) FROM dim_product
    UNION ALL SELECT 'dim_product', 'supplier', 'too_long', count(*) FILTER (WHERE length(supplier) > 100) FROM dim_product
    UNION ALL SELECT 'fact_sales', 'transaction_id', 'null', count(*) FILTER (WHERE transaction_id IS NULL) FROM clean_sales
    UNION ALL SELECT 'fact_sales', 'txn_date', 'null', count(*) FILTER (WHERE txn_date IS NULL) FROM clean_sales
    UNION ALL SELECT 'fact_sales', 'store_id', 'null', count(*) FILTER (WHERE store_id IS NULL) FROM clean_sales
    UNION ALL SELECT 'fact_sales', 'product_id', 'null', count(*) FILTER (WHERE product_id IS NULL) FROM clean_sales
    UNION ALL SELECT 'fact_sales', 'transaction_id', 'too_long', count(*) FILTER (WHERE length(transaction_id) > 15) FROM clean_sales
    UNION ALL SELECT 'fact_sales', 'store_id', 'too_long', count(*) FILTER (WHERE length(store_id) > 10) FROM clean_sales
    UNION ALL SELECT 'fact_sales', 'product_id', 'too_long', count(*) FILTER (WHERE length(product_id) > 10) FROM clean_sales
    UNION ALL SELECT 'fact_sales', 'payment_method', 'too_long', count(*) FILTER (WHERE length(payment_method) > 20) FROM clean_sales
    UNION ALL SELECT 'fact_sales', 'channel', 'too_long', count(*) FILTER (WHERE length(channel) > 20) FROM clean_sales
    UNION ALL SELECT 'fact_sales', 'customer_type', 'too_long', count(*) FILTER (WHERE length(customer_type) > 20) FROM clean_sales
)
SELECT table_name, column_name, violation, CAST(n AS BIGINT) AS row_count FROM v WHERE n > 0
