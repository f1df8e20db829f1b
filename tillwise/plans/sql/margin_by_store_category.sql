SELECT u.store_id, p.category,
       count(*) AS transaction_count,
       CAST(sum(line_revenue) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(line_revenue) FILTER (unit_cost IS NULL), 0) AS DECIMAL(38,2)) AS uncosted_revenue,
       CAST(coalesce(sum(quantity * unit_cost), 0) AS DECIMAL(38,2)) AS cost,
       CAST(coalesce(sum(line_revenue - quantity * unit_cost), 0) AS DECIMAL(38,2)) AS margin,
       CAST(sum(line_revenue - quantity * unit_cost) AS DOUBLE)
           / nullif(CAST(sum(line_revenue) FILTER (unit_cost IS NOT NULL) AS DOUBLE), 0) AS margin_share,
       count(*) FILTER (unit_price < unit_cost) AS below_cost
FROM usable u JOIN acc_product p USING (product_id)
GROUP BY u.store_id, p.category
