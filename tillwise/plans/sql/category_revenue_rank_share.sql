, by_cat AS (
    SELECT p.category, count(*) AS n, sum(u.line_revenue) AS r
    FROM usable u JOIN acc_product p ON u.product_id = p.product_id
    GROUP BY p.category
),
ranked AS (
    SELECT category, r,
           CAST(rank() OVER (ORDER BY r DESC) AS INTEGER) AS revenue_rank,
           CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS volume_rank,
           CASE WHEN sum(r) OVER () <> 0 THEN CAST(r AS DOUBLE) / CAST(sum(r) OVER () AS DOUBLE) END AS revenue_share
    FROM by_cat
)
SELECT category, CAST(r AS DECIMAL(38,2)) AS gross_revenue, revenue_rank, volume_rank, revenue_share,
       sum(revenue_share) OVER (ORDER BY revenue_rank RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM ranked
