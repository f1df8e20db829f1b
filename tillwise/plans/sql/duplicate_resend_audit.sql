, g AS (
    SELECT *,
        count(*) OVER w AS copies,
        max(exported_at) OVER w AS last_at,
        min(exported_at) OVER w AS first_at
    FROM sales_ranked
    WHERE NOT blank
    WINDOW w AS (PARTITION BY transaction_id, "date", store_id, product_id, quantity, unit_price, payment_method, channel, customer_type)
),
f AS (
    SELECT transaction_id, "date", store_id, product_id, quantity, unit_price, payment_method, channel, customer_type,
           count(DISTINCT source_file) AS files
    FROM sales_ranked WHERE NOT blank GROUP BY ALL
)
SELECT g.source_file AS first_source_file, g.line_number AS first_line_number, g.transaction_id,
       CAST(g.copies AS BIGINT) AS copies, CAST(f.files AS BIGINT) AS files,
       CAST(floor((epoch_us(g.last_at) - epoch_us(g.first_at)) / 3600000000) AS BIGINT) AS spread_hours
FROM g JOIN f
  ON g.transaction_id IS NOT DISTINCT FROM f.transaction_id AND g."date" IS NOT DISTINCT FROM f."date"
 AND g.store_id IS NOT DISTINCT FROM f.store_id AND g.product_id IS NOT DISTINCT FROM f.product_id
 AND g.quantity IS NOT DISTINCT FROM f.quantity AND g.unit_price IS NOT DISTINCT FROM f.unit_price
 AND g.payment_method IS NOT DISTINCT FROM f.payment_method AND g.channel IS NOT DISTINCT FROM f.channel
 AND g.customer_type IS NOT DISTINCT FROM f.customer_type
WHERE g.copy_no = 1 AND g.copies > 1
