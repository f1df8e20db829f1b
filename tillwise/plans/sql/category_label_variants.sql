SELECT
    CASE WHEN category IS NOT NULL AND category NOT IN (SELECT m FROM markers)
         THEN array_to_string(list_transform(regexp_extract_all(
                  regexp_replace(category, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
                  '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END AS clean_label,
    category AS raw_value,
    CAST(count(*) AS BIGINT) AS row_count
FROM inventory
GROUP BY ALL
