SELECT store_id, CAST(count(*) AS BIGINT) AS flagged_rows, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM fact WHERE flag_negative_quantity GROUP BY store_id
