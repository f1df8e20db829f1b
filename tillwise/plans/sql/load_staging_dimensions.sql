SELECT 'stg_store' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS loaded_rows FROM clean_stores
UNION ALL SELECT 'stg_product', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM clean_inventory
