SELECT
    CASE
        WHEN "date" IS NULL THEN 'missing'
        WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime("date", '%Y-%m-%d') IS NOT NULL THEN 'iso'
        WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime("date", '%m/%d/%Y') IS NOT NULL THEN 'month_first'
        WHEN regexp_full_match("date", '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') AND try_strptime("date", '%d-%b-%Y') IS NOT NULL THEN 'day_month_name'
        ELSE 'unparsed'
    END AS format_name,
    CAST(count(*) AS BIGINT) AS row_count
FROM sales_kept
GROUP BY 1
