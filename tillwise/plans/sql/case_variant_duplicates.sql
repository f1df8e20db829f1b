, g AS (
    SELECT *,
        row_number() OVER (PARTITION BY transaction_id, txn_date, store_id, product_id, quantity, unit_price, payment_method,
                                        channel, customer_type, flag_negative_quantity
                           ORDER BY exported_at, source_file, line_number) AS rn,
        count(*) OVER (PARTITION BY transaction_id, txn_date, store_id, product_id, quantity, unit_price, payment_method,
                                    channel, customer_type, flag_negative_quantity) AS copies
    FROM clean_sales
)
SELECT source_file AS first_source_file, line_number AS first_line_number, transaction_id, CAST(copies AS BIGINT) AS copies
FROM g WHERE rn = 1 AND copies > 1
