, cells(table_name, column_name, raw_value, readable) AS (
    SELECT 'inventory', 'stock_on_hand', stock_on_hand, regexp_full_match(trim(stock_on_hand), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        AND TRY_CAST(round(TRY_CAST(trim(stock_on_hand) AS DECIMAL(38,18)), 0) AS INTEGER) IS NOT NULL FROM inv_n
    UNION ALL SELECT 'inventory', 'reorder_level', reorder_level, regexp_full_match(trim(reorder_level), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        AND TRY_CAST(round(TRY_CAST(trim(reorder_level) AS DECIMAL(38,18)), 0) AS INTEGER) IS NOT NULL FROM inv_n
    UNION ALL SELECT 'inventory', 'unit_cost', unit_cost, regexp_full_match(trim(unit_cost), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        AND TRY_CAST(TRY_CAST(trim(unit_cost) AS DECIMAL(38,18)) AS DECIMAL(10,2)) IS NOT NULL FROM inv_n
    UNION ALL SELECT 'sales_transactions', 'txn_date', k."date", c.txn_date IS NOT NULL
        FROM sales_kept k JOIN clean_sales c USING (source_file, line_number)
    UNION ALL SELECT 'sales_transactions', 'quantity', k.quantity, c.quantity IS NOT NULL
        FROM sales_kept k JOIN clean_sales c USING (source_file, line_number)
    UNION ALL SELECT 'sales_transactions', 'unit_price', k.unit_price, c.unit_price IS NOT NULL
        FROM sales_kept k JOIN clean_sales c USING (source_file, line_number)
)
SELECT table_name, column_name, raw_value, count(*) AS row_count FROM cells
WHERE raw_value IS NOT NULL AND NOT readable
GROUP BY table_name, column_name, raw_value
