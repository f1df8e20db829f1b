, sold AS (
    SELECT product_id, sum(quantity) AS units FROM fact
    WHERE NOT flag_negative_quantity AND txn_date > (SELECT max(txn_date) FROM fact) - 28
    GROUP BY product_id
),
provisional AS (
    SELECT product_id FROM clean_inventory GROUP BY product_id
    HAVING count(DISTINCT stock_on_hand) + max(CASE WHEN stock_on_hand IS NULL THEN 1 ELSE 0 END) > 1
)
SELECT product_id, product_name, stock_on_hand, reorder_level, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN stock_on_hand <= reorder_level THEN 0.0::DOUBLE
            WHEN units > 0 THEN (stock_on_hand - reorder_level) / (units / 28.0::DOUBLE) END AS days_to_reorder,
       product_id IN (SELECT product_id FROM provisional WHERE product_id IS NOT NULL) AS provisional
FROM acc_product LEFT JOIN sold USING (product_id)
