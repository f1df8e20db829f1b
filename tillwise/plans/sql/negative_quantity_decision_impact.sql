, sums AS (
    SELECT store_id,
           coalesce(sum(quantity * unit_price) FILTER (WHERE NOT flag_negative_quantity), 0) AS reported,
           coalesce(sum(quantity * unit_price) FILTER (WHERE flag_negative_quantity), 0) AS negative,
           count(*) FILTER (WHERE flag_negative_quantity AND quantity * unit_price IS NOT NULL) AS priced_rows,
           count(*) FILTER (WHERE flag_negative_quantity AND quantity * unit_price IS NULL) AS unpriced_rows
    FROM fact GROUP BY store_id
)
SELECT store_id, CAST(reported AS DECIMAL(38,2)) AS reported_revenue, priced_rows, unpriced_rows,
       CAST(reported + negative AS DECIMAL(38,2)) AS if_returns, CAST(reported - negative AS DECIMAL(38,2)) AS if_errors
FROM sums
