SELECT transaction_id, CAST(count(*) AS BIGINT) AS row_count,
    list_sort(list_filter([
        CASE WHEN count(DISTINCT txn_date) > 1 OR (count(txn_date) > 0 AND count(txn_date) < count(*)) THEN 'txn_date' END,
        CASE WHEN count(DISTINCT store_id) > 1 OR (count(store_id) > 0 AND count(store_id) < count(*)) THEN 'store_id' END,
        CASE WHEN count(DISTINCT product_id) > 1 OR (count(product_id) > 0 AND count(product_id) < count(*)) THEN 'product_id' END,
        CASE WHEN count(DISTINCT quantity) > 1 OR (count(quantity) > 0 AND count(quantity) < count(*)) THEN 'quantity' END,
        CASE WHEN count(DISTINCT unit_price) > 1 OR (count(unit_price) > 0 AND count(unit_price) < count(*)) THEN 'unit_price' END,
        CASE WHEN count(DISTINCT payment_method) > 1 OR (count(payment_method) > 0 AND count(payment_method) < count(*)) THEN 'payment_method' END,
        CASE WHEN count(DISTINCT channel) > 1 OR (count(channel) > 0 AND count(channel) < count(*)) THEN 'channel' END,
        CASE WHEN count(DISTINCT customer_type) > 1 OR (count(customer_type) > 0 AND count(customer_type) < count(*)) THEN 'customer_type' END,
        CASE WHEN count(DISTINCT flag_negative_quantity) > 1 THEN 'flag_negative_quantity' END
    ], lambda x: x IS NOT NULL)) AS differing_columns
FROM clean_sales
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
