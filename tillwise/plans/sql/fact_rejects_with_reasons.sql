, checked AS (
    SELECT s.source_file, s.line_number, s.transaction_id,
        list_sort(list_filter([
            CASE WHEN s.transaction_id IN (SELECT transaction_id FROM dup_ids) THEN 'duplicate_transaction_id' END,
            CASE WHEN coalesce(length(s.payment_method) > 20, false) OR coalesce(length(s.channel) > 20, false)
                      OR coalesce(length(s.customer_type) > 20, false) THEN 'long_label' END,
            CASE WHEN length(s.transaction_id) > 15 THEN 'long_transaction_id' END,
            CASE WHEN s.product_id IS NULL THEN 'null_product_id' END,
            CASE WHEN s.store_id IS NULL THEN 'null_store_id' END,
            CASE WHEN s.transaction_id IS NULL THEN 'null_transaction_id' END,
            CASE WHEN s.txn_date IS NULL THEN 'null_txn_date' END,
            CASE WHEN s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM acc_product) THEN 'unknown_product_id' END,
            CASE WHEN s.store_id IS NOT NULL AND s.store_id NOT IN (SELECT store_id FROM acc_store) THEN 'unknown_store_id' END
        ], lambda x: x IS NOT NULL)) AS reasons
    FROM clean_sales s
)
SELECT source_file, line_number, transaction_id, reasons FROM checked WHERE len(reasons) > 0
