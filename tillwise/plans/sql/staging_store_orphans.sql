SELECT s.source_file, s.line_number, s.transaction_id, s.store_id
FROM clean_sales s LEFT JOIN (SELECT DISTINCT store_id FROM dim_store) d ON s.store_id = d.store_id
WHERE d.store_id IS NULL
