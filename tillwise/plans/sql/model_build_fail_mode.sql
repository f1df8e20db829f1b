, r(rule, n) AS (
    SELECT 'duplicate_transaction_id', count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM dup_ids)) FROM clean_sales
    UNION ALL SELECT 'long_label', count(*) FILTER (WHERE coalesce(length(payment_method) > 20, false)
        OR coalesce(length(channel) > 20, false) OR coalesce(length(customer_type) > 20, false)) FROM clean_sales
    UNION ALL SELECT 'long_transaction_id', count(*) FILTER (WHERE length(transaction_id) > 15) FROM clean_sales
    UNION ALL SELECT 'null_product_id', count(*) FILTER (WHERE product_id IS NULL) FROM clean_sales
    UNION ALL SELECT 'null_store_id', count(*) FILTER (WHERE store_id IS NULL) FROM clean_sales
    UNION ALL SELECT 'null_store_key', count(*) FILTER (WHERE store_id IS NULL) FROM dim_store
    UNION ALL SELECT 'null_transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM clean_sales
    UNION ALL SELECT 'null_txn_date', count(*) FILTER (WHERE txn_date IS NULL) FROM clean_sales
    UNION ALL SELECT 'unknown_product_id', count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM acc_product)) FROM clean_sales
    UNION ALL SELECT 'unknown_store_id', count(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM acc_store)) FROM clean_sales
    UNION ALL SELECT 'duplicate_store_key', count(*) FROM dim_store d JOIN store_key_rows k ON d.store_id = k.store_id WHERE k.n > 1
    UNION ALL SELECT 'null_store_name', count(*) FILTER (WHERE store_name IS NULL) FROM dim_store
    UNION ALL SELECT 'long_dimension_value',
        (SELECT count(*) FROM dim_store WHERE coalesce(length(store_id) > 10, false) OR coalesce(length(store_name) > 100, false)
            OR coalesce(length(city) > 50, false) OR coalesce(length(region) > 50, false))
      + (SELECT count(*) FROM dim_product WHERE coalesce(length(product_id) > 10, false) OR coalesce(length(product_name) > 150, false)
            OR coalesce(length(category) > 50, false) OR coalesce(length(supplier) > 100, false))
)
SELECT rule, CAST(n AS BIGINT) AS violating_rows FROM r WHERE n > 0
