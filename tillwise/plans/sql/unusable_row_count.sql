SELECT CAST(count(*) AS BIGINT) AS unusable_rows FROM fact WHERE quantity IS NULL OR unit_price IS NULL
