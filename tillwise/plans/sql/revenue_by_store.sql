, by_store AS (
    SELECT d.store_name, d.city, count(*) AS n, sum(u.line_revenue) AS r
    FROM usable u JOIN acc_store d ON u.store_id = d.store_id
    GROUP BY d.store_name, d.city
)
SELECT store_name, city, CAST(n AS BIGINT) AS transaction_count, CAST(r AS DECIMAL(38,2)) AS gross_revenue,
       -- exact half-up rounding of r / n to cents (DuckDB averages decimals as doubles)
       CAST(CASE WHEN r >= 0
                 THEN (2 * CAST(r * 100 AS HUGEINT) + n) // (2 * n)
                 ELSE -((2 * CAST(-r * 100 AS HUGEINT) + n) // (2 * n)) END / 100.0 AS DECIMAL(38,2)) AS avg_transaction_value
FROM by_store
ORDER BY gross_revenue DESC, store_name ASC NULLS LAST, city ASC NULLS LAST
