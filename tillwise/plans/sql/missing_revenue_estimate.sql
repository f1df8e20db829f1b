, means AS (
    SELECT product_id, avg(quantity) AS mean_quantity, avg(CAST(unit_price AS DOUBLE)) AS mean_price FROM usable GROUP BY product_id
),
valued AS (
    SELECT f.*, NOT flag_negative_quantity AND (quantity IS NULL OR unit_price IS NULL) AS incomplete,
           coalesce(quantity, mean_quantity) * coalesce(CAST(unit_price AS DOUBLE), mean_price) AS estimate, mean_price
    FROM fact f LEFT JOIN means USING (product_id)
)
SELECT store_id,
       CAST(coalesce(sum(quantity * unit_price) FILTER (WHERE NOT flag_negative_quantity), 0) AS DECIMAL(38,2)) AS reported_revenue,
       count(*) FILTER (WHERE incomplete) AS incomplete_rows,
       coalesce(sum(estimate) FILTER (WHERE incomplete), 0) AS estimated_revenue,
       count(*) FILTER (WHERE incomplete AND mean_price IS NULL) AS unestimated_rows
FROM valued GROUP BY store_id
