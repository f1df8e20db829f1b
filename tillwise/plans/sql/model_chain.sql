-- Shared CTEs: raw exports -> clean tables -> dimensions -> checked fact -> usable sales.
-- DuckDB dialect, over views store_locations, inventory and sales_transactions.
-- Each query file continues this WITH clause with its own CTEs and final SELECT.
WITH
markers(m) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
clean_stores AS (
    SELECT
        upper(CASE WHEN store_id IN (SELECT m FROM markers) THEN NULL ELSE store_id END) AS store_id,
        CASE WHEN store_name IN (SELECT m FROM markers) THEN NULL ELSE store_name END AS store_name,
        CASE WHEN city IN (SELECT m FROM markers) THEN NULL ELSE city END AS city,
        CASE WHEN region IN (SELECT m FROM markers) THEN NULL ELSE region END AS region
    FROM store_locations
),
inv_n AS (
    SELECT
        CASE WHEN product_id IN (SELECT m FROM markers) THEN NULL ELSE product_id END AS product_id,
        CASE WHEN product_name IN (SELECT m FROM markers) THEN NULL ELSE product_name END AS product_name,
        CASE WHEN category IN (SELECT m FROM markers) THEN NULL ELSE category END AS category,
        CASE WHEN stock_on_hand IN (SELECT m FROM markers) THEN NULL ELSE stock_on_hand END AS stock_on_hand,
        CASE WHEN reorder_level IN (SELECT m FROM markers) THEN NULL ELSE reorder_level END AS reorder_level,
        CASE WHEN unit_cost IN (SELECT m FROM markers) THEN NULL ELSE unit_cost END AS unit_cost,
        CASE WHEN supplier IN (SELECT m FROM markers) THEN NULL ELSE supplier END AS supplier
    FROM inventory
),
inv_t AS (
    SELECT *,
        regexp_replace(category, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cat_s,
        regexp_replace(stock_on_hand, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stock_s,
        regexp_replace(reorder_level, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS reorder_s,
        regexp_replace(unit_cost, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cost_s
    FROM inv_n
),
clean_inventory AS (
    SELECT
        product_id,
        product_name,
        CASE WHEN category IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(cat_s, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END AS category,
        CASE WHEN regexp_full_match(stock_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(stock_s AS DECIMAL(38,18)), 0) AS INTEGER) END AS stock_on_hand,
        CASE WHEN regexp_full_match(reorder_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(reorder_s AS DECIMAL(38,18)), 0) AS INTEGER) END AS reorder_level,
        CASE WHEN regexp_full_match(cost_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(cost_s AS DECIMAL(38,18)) AS DECIMAL(10,2)) END AS unit_cost,
        supplier
    FROM inv_t
),
sales_n AS (
    SELECT
        CASE WHEN transaction_id IN (SELECT m FROM markers) THEN NULL ELSE transaction_id END AS transaction_id,
        CASE WHEN "date" IN (SELECT m FROM markers) THEN NULL ELSE "date" END AS "date",
        CASE WHEN store_id IN (SELECT m FROM markers) THEN NULL ELSE store_id END AS store_id,
        CASE WHEN product_id IN (SELECT m FROM markers) THEN NULL ELSE product_id END AS product_id,
        CASE WHEN quantity IN (SELECT m FROM markers) THEN NULL ELSE quantity END AS quantity,
        CASE WHEN unit_price IN (SELECT m FROM markers) THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN payment_method IN (SELECT m FROM markers) THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN channel IN (SELECT m FROM markers) THEN NULL ELSE channel END AS channel,
        CASE WHEN customer_type IN (SELECT m FROM markers) THEN NULL ELSE customer_type END AS customer_type,
        source_file, line_number, exported_at
    FROM sales_transactions
),
sales_ranked AS (
    SELECT *,
        (transaction_id IS NULL AND "date" IS NULL AND store_id IS NULL AND product_id IS NULL AND quantity IS NULL
         AND unit_price IS NULL AND payment_method IS NULL AND channel IS NULL AND customer_type IS NULL) AS blank,
        row_number() OVER (
            PARTITION BY transaction_id, "date", store_id, product_id, quantity, unit_price, payment_method, channel, customer_type
            ORDER BY exported_at, source_file, line_number) AS copy_no
    FROM sales_n
),
sales_kept AS (
    SELECT *,
        regexp_replace(quantity, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS qty_s,
        regexp_replace(unit_price, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s,
        regexp_replace(payment_method, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS pay_s,
        regexp_replace(channel, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS chan_s,
        regexp_replace(customer_type, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cust_s
    FROM sales_ranked
    WHERE NOT blank AND copy_no = 1
),
sales_typed AS (
    SELECT
        source_file, line_number, exported_at, transaction_id,
        CASE
            WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("date", '%m/%d/%Y') AS DATE)
            WHEN regexp_full_match("date", '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime("date", '%d-%b-%Y') AS DATE)
        END AS txn_date,
        upper(store_id) AS store_id,
        product_id,
        CASE WHEN regexp_full_match(qty_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(qty_s AS DECIMAL(38,18)) END AS qty_exact,
        CASE WHEN regexp_full_match(price_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(price_s AS DECIMAL(38,18)) AS DECIMAL(10,2)) END AS unit_price,
        CASE WHEN payment_method IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(pay_s, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END AS pay_t,
        CASE WHEN channel IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(chan_s, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END AS channel,
        CASE WHEN customer_type IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(cust_s, '\p{L}+|\P{L}+'), lambda t: upper(t[1]) || lower(t[2:])), '') END AS customer_type
    FROM sales_kept
),
clean_sales AS (
    SELECT
        source_file, line_number, exported_at, transaction_id, txn_date, store_id, product_id,
        TRY_CAST(round(qty_exact, 0) AS INTEGER) AS quantity,
        unit_price,
        CASE WHEN pay_t = 'Gcash' THEN 'GCash' ELSE pay_t END AS payment_method,
        channel, customer_type,
        coalesce(qty_exact < 0, false) AS flag_negative_quantity
    FROM sales_typed
),
dim_store AS (
    SELECT DISTINCT store_id, store_name, city, region FROM clean_stores
),
dim_product AS (
    SELECT product_id, max(product_name) AS product_name, max(category) AS category, max(stock_on_hand) AS stock_on_hand,
           max(reorder_level) AS reorder_level, max(unit_cost) AS unit_cost, max(supplier) AS supplier
    FROM clean_inventory WHERE product_id IS NOT NULL GROUP BY product_id
),
store_key_rows AS (
    SELECT store_id, count(*) AS n FROM dim_store WHERE store_id IS NOT NULL GROUP BY store_id
),
acc_store AS (
    SELECT d.* FROM dim_store d JOIN store_key_rows k ON d.store_id = k.store_id
    WHERE k.n = 1 AND d.store_name IS NOT NULL
      AND length(d.store_id) <= 10 AND length(d.store_name) <= 100
      AND coalesce(length(d.city) <= 50, true) AND coalesce(length(d.region) <= 50, true)
),
acc_product AS (
    SELECT * FROM dim_product
    WHERE length(product_id) <= 10 AND coalesce(length(product_name) <= 150, true)
      AND coalesce(length(category) <= 50, true) AND coalesce(length(supplier) <= 100, true)
),
dup_ids AS (
    SELECT transaction_id FROM clean_sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
),
fact_lineage AS (
    SELECT s.* FROM clean_sales s
    WHERE s.store_id IN (SELECT store_id FROM acc_store)
      AND s.product_id IN (SELECT product_id FROM acc_product)
      AND s.txn_date IS NOT NULL
      AND s.transaction_id IS NOT NULL AND length(s.transaction_id) <= 15
      AND s.transaction_id NOT IN (SELECT transaction_id FROM dup_ids)
      AND coalesce(length(s.payment_method) <= 20, true)
      AND coalesce(length(s.channel) <= 20, true)
      AND coalesce(length(s.customer_type) <= 20, true)
),
fact AS (
    SELECT transaction_id, txn_date, store_id, product_id, quantity, unit_price, payment_method, channel,
           customer_type, flag_negative_quantity
    FROM fact_lineage
),
usable AS (
    SELECT transaction_id, txn_date, store_id, product_id, channel, quantity, unit_price,
           CAST(quantity * unit_price AS DECIMAL(38,2)) AS line_revenue
    FROM fact
    WHERE NOT flag_negative_quantity AND quantity IS NOT NULL AND unit_price IS NOT NULL
)
