, c AS (SELECT channel, count(*) AS n, sum(line_revenue) AS r FROM usable GROUP BY channel)
SELECT channel, CAST(n AS BIGINT) AS transaction_count, CAST(r AS DECIMAL(38,2)) AS gross_revenue,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) AS volume_share,
       CASE WHEN sum(r) OVER () <> 0 THEN CAST(r AS DOUBLE) / CAST(sum(r) OVER () AS DOUBLE) END AS revenue_share,
       CAST(CASE WHEN r >= 0
                 THEN (2 * CAST(r * 100 AS HUGEINT) + n) // (2 * n)
                 ELSE -((2 * CAST(-r * 100 AS HUGEINT) + n) // (2 * n)) END / 100.0 AS DECIMAL(38,2)) AS avg_transaction_value
FROM c
