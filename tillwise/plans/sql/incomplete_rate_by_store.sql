SELECT store_id, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS missing_quantity,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS missing_price,
       CAST(count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) AS BIGINT) AS incomplete,
       CAST(count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) AS DOUBLE) / count(*) AS incomplete_share
FROM fact GROUP BY store_id
