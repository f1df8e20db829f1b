SELECT 'store_locations' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE (store_id IS NULL OR store_id IN (SELECT m FROM markers))
                             AND (store_name IS NULL OR store_name IN (SELECT m FROM markers))
                             AND (city IS NULL OR city IN (SELECT m FROM markers))
                             AND (region IS NULL OR region IN (SELECT m FROM markers))) AS BIGINT) AS blank_rows,
       CAST([] AS VARCHAR[]) AS missing_columns
FROM store_locations
UNION ALL
SELECT 'inventory', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE product_id IS NULL AND product_name IS NULL AND category IS NULL
           AND stock_on_hand IS NULL AND reorder_level IS NULL AND unit_cost IS NULL AND supplier IS NULL) AS BIGINT), CAST([] AS VARCHAR[])
FROM inv_n
UNION ALL
SELECT 'sales_transactions', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE blank) AS BIGINT), CAST([] AS VARCHAR[])
FROM sales_ranked
