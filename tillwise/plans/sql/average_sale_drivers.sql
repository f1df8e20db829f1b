, product_means AS (
    SELECT product_id, avg(CAST(line_revenue AS DOUBLE)) AS mean FROM usable GROUP BY product_id
),
segments AS (
    SELECT 'store' AS segment_type, store_id AS segment, product_id, line_revenue FROM usable
    UNION ALL SELECT 'channel', channel, product_id, line_revenue FROM usable
)
SELECT segment_type, segment, count(*) AS transaction_count, avg(CAST(line_revenue AS DOUBLE)) AS avg_sale,
       avg(mean) AS expected_sale, (SELECT avg(CAST(line_revenue AS DOUBLE)) FROM usable) AS overall_sale
FROM segments JOIN product_means USING (product_id)
GROUP BY segment_type, segment
