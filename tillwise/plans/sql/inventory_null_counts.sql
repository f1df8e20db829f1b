SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
    SELECT
        count(*) FILTER (WHERE product_id IS NULL) AS product_id,
        count(*) FILTER (WHERE product_name IS NULL) AS product_name,
        count(*) FILTER (WHERE category IS NULL) AS category,
        count(*) FILTER (WHERE stock_on_hand IS NULL) AS stock_on_hand,
        count(*) FILTER (WHERE reorder_level IS NULL) AS reorder_level,
        count(*) FILTER (WHERE unit_cost IS NULL) AS unit_cost,
        count(*) FILTER (WHERE supplier IS NULL) AS supplier
    FROM clean_inventory
) UNPIVOT (null_count FOR column_name IN (product_id, product_name, category, stock_on_hand, reorder_level,
                                          unit_cost, supplier))
