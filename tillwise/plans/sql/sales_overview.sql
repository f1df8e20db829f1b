SELECT
    CAST(coalesce((SELECT sum(line_revenue) FROM usable), 0) AS DECIMAL(38,2)) AS total_revenue,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST((SELECT count(*) FROM usable) AS BIGINT) AS usable_transactions,
    CAST(count(*) FILTER (WHERE flag_negative_quantity) AS BIGINT) AS negative_transactions,
    CAST(count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) AS BIGINT) AS incomplete_transactions,
    CASE WHEN count(*) > 0
         THEN CAST(count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL) AS DOUBLE) / count(*) END AS incomplete_share
FROM fact
