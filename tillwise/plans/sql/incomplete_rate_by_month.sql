SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, channel, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) AS BIGINT) AS incomplete,
       CAST(count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) AS DOUBLE) / count(*) AS incomplete_share
FROM fact GROUP BY 1, 2
