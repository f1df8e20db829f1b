SELECT channel, CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(line_revenue) AS DECIMAL(38,2)) AS gross_revenue
FROM usable
GROUP BY channel
