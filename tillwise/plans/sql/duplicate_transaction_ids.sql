SELECT transaction_id, CAST(count(*) AS BIGINT) AS row_count
FROM clean_sales GROUP BY transaction_id HAVING count(*) > 1
