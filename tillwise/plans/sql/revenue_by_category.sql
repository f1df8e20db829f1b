SELECT p.category, CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(u.line_revenue) AS DECIMAL(38,2)) AS gross_revenue
FROM usable u JOIN acc_product p ON u.product_id = p.product_id
GROUP BY p.category
ORDER BY gross_revenue DESC, category ASC NULLS LAST
