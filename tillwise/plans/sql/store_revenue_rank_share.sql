, by_store AS (
    SELECT d.store_name, d.city, count(*) AS n, sum(u.line_revenue) AS r
    FROM usable u JOIN acc_store d ON u.store_id = d.store_id
    GROUP BY d.store_name, d.city
),
rep AS (
    SELECT store_name, city, n, r,
           CASE WHEN r >= 0 THEN (2 * CAST(r * 100 AS HUGEINT) + n) // (2 * n)
                ELSE -((2 * CAST(-r * 100 AS HUGEINT) + n) // (2 * n)) END AS avg_cents
    FROM by_store
)
SELECT store_name, city, CAST(n AS BIGINT) AS transaction_count, CAST(r AS DECIMAL(38,2)) AS gross_revenue,
       CAST(rank() OVER (ORDER BY r DESC) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS volume_rank,
       CAST(rank() OVER (ORDER BY avg_cents DESC) AS INTEGER) AS avg_rank,
       CASE WHEN sum(r) OVER () <> 0 THEN CAST(r AS DOUBLE) / CAST(sum(r) OVER () AS DOUBLE) END AS revenue_share
FROM rep
