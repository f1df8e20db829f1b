, k AS (
    SELECT regexp_replace(
               regexp_replace(lower(supplier), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
               '\.$', '') AS supplier_key,
           supplier AS variant, count(*) AS n
    FROM clean_inventory WHERE supplier IS NOT NULL GROUP BY 1, 2
)
SELECT supplier_key, variant, CAST(n AS BIGINT) AS product_rows
FROM k WHERE supplier_key IN (SELECT supplier_key FROM k GROUP BY supplier_key HAVING count(*) > 1)
