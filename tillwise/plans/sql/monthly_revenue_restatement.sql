, valid AS (
    SELECT s.*, CAST(quantity * unit_price AS DECIMAL(38,2)) AS revenue, date_trunc('month', txn_date)::DATE AS month,
           epoch_us(CAST(date_trunc('month', txn_date) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP)) AS report
    FROM clean_sales s
    WHERE store_id IN (SELECT store_id FROM acc_store) AND product_id IN (SELECT product_id FROM acc_product)
      AND txn_date IS NOT NULL AND length(transaction_id) <= 15
      AND coalesce(length(payment_method) <= 20, true) AND coalesce(length(channel) <= 20, true)
      AND coalesce(length(customer_type) <= 20, true)
      AND NOT flag_negative_quantity AND quantity IS NOT NULL AND unit_price IS NOT NULL
),
landed AS (
    SELECT transaction_id, count(*) AS n, list(epoch_us(exported_at)) AS times FROM clean_sales GROUP BY transaction_id
),
states AS (
    SELECT month, revenue, n = 1 AS now,
           epoch_us(exported_at) < report AND len(list_filter(times, lambda t: t < report)) = 1 AS then_
    FROM valid JOIN landed USING (transaction_id)
)
SELECT month,
       count(*) FILTER (WHERE then_) AS reported_transactions,
       CAST(coalesce(sum(revenue) FILTER (WHERE then_), 0) AS DECIMAL(38,2)) AS reported_revenue,
       count(*) FILTER (WHERE now) AS current_transactions,
       CAST(coalesce(sum(revenue) FILTER (WHERE now), 0) AS DECIMAL(38,2)) AS current_revenue,
       count(*) FILTER (WHERE now AND NOT then_) AS added,
       count(*) FILTER (WHERE then_ AND NOT now) AS withdrawn
FROM states WHERE now OR then_ GROUP BY month
