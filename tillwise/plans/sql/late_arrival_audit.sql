, d AS (
    SELECT store_id, datediff('day', txn_date, CAST(timezone('UTC', exported_at) AS DATE)) AS delay
    FROM clean_sales WHERE txn_date IS NOT NULL AND store_id IS NOT NULL
)
SELECT store_id, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE delay > 1) AS BIGINT) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY store_id HAVING count(*) FILTER (WHERE delay > 1) > 0
