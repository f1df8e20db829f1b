SELECT 'stores' AS export_name, CAST(count(*) AS BIGINT) AS rows_written FROM clean_stores
UNION ALL SELECT 'inventory', CAST(count(*) AS BIGINT) FROM clean_inventory
UNION ALL SELECT 'sales', CAST(count(*) AS BIGINT) FROM clean_sales
