, kept_raw AS (
    SELECT c.payment_method, c.channel, c.customer_type,
           r.payment_method AS raw_payment_method, r.channel AS raw_channel, r.customer_type AS raw_customer_type
    FROM clean_sales c JOIN sales_transactions r ON c.source_file = r.source_file AND c.line_number = r.line_number
)
SELECT 'payment_method' AS column_name, payment_method AS clean_label, raw_payment_method AS raw_value, CAST(count(*) AS BIGINT) AS row_count
FROM kept_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'channel', channel, raw_channel, CAST(count(*) AS BIGINT) FROM kept_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'customer_type', customer_type, raw_customer_type, CAST(count(*) AS BIGINT) FROM kept_raw GROUP BY 1, 2, 3
