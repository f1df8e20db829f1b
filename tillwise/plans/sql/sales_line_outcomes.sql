, checked AS (
    SELECT s.source_file, s.line_number, s.quantity, s.unit_price, s.flag_negative_quantity,
        list_sort(list_filter([
            CASE WHEN s.transaction_id IN (SELECT transaction_id FROM dup_ids) THEN 'duplicate_transaction_id' END,
            CASE WHEN greatest(length(s.payment_method), length(s.channel), length(s.customer_type)) > 20 THEN 'long_label' END,
            CASE WHEN length(s.transaction_id) > 15 THEN 'long_transaction_id' END,
            CASE WHEN s.product_id IS NULL THEN 'null_product_id' END,
            CASE WHEN s.store_id IS NULL THEN 'null_store_id' END,
            CASE WHEN s.transaction_id IS NULL THEN 'null_transaction_id' END,
            CASE WHEN s.txn_date IS NULL THEN 'null_txn_date' END,
            CASE WHEN s.product_id NOT IN (SELECT product_id FROM acc_product) THEN 'unknown_product_id' END,
            CASE WHEN s.store_id NOT IN (SELECT store_id FROM acc_store) THEN 'unknown_store_id' END
        ], lambda x: x IS NOT NULL)) AS rules,
        list_filter([
            CASE WHEN s.unit_price IS NULL THEN 'missing_price' END,
            CASE WHEN s.quantity IS NULL THEN 'missing_quantity' END,
            CASE WHEN s.flag_negative_quantity THEN 'negative_quantity' END
        ], lambda x: x IS NOT NULL) AS faults
    FROM clean_sales s
),
firsts AS (
    SELECT *,
        first_value(source_file) OVER same_content AS kept_source_file,
        first_value(line_number) OVER same_content AS kept_line_number
    FROM sales_ranked
    WINDOW same_content AS (
        PARTITION BY transaction_id, "date", store_id, product_id, quantity, unit_price, payment_method, channel, customer_type
        ORDER BY exported_at, source_file, line_number)
)
SELECT source_file, line_number,
       CASE WHEN len(rules) > 0 THEN 'rejected' WHEN len(faults) > 0 THEN 'unusable' ELSE 'usable' END AS outcome,
       CAST(NULL AS VARCHAR) AS kept_source_file, CAST(NULL AS INTEGER) AS kept_line_number,
       CASE WHEN len(rules) > 0 THEN rules ELSE faults END AS reasons
FROM checked
UNION ALL
SELECT source_file, line_number, CASE WHEN blank THEN 'blank' ELSE 'repeat' END,
       CASE WHEN NOT blank THEN kept_source_file END, CASE WHEN NOT blank THEN kept_line_number END, CAST([] AS VARCHAR[])
FROM firsts WHERE blank OR copy_no > 1
