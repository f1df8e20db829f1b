, u AS (SELECT count(*) AS n, coalesce(sum(line_revenue), 0) AS r FROM usable),
st AS (SELECT count(*) AS n, coalesce(sum(u.line_revenue), 0) AS r FROM usable u JOIN acc_store d ON u.store_id = d.store_id),
ca AS (SELECT count(*) AS n, coalesce(sum(u.line_revenue), 0) AS r FROM usable u JOIN acc_product p ON u.product_id = p.product_id),
ch AS (SELECT count(*) AS n, coalesce(sum(line_revenue), 0) AS r FROM usable)
SELECT CAST(u.n AS BIGINT) AS usable_transactions, CAST(u.r AS DECIMAL(38,2)) AS usable_revenue,
       CAST(st.n AS BIGINT) AS store_transactions, CAST(ca.n AS BIGINT) AS category_transactions,
       CAST(ch.n AS BIGINT) AS channel_transactions,
       CAST(st.r AS DECIMAL(38,2)) AS store_revenue, CAST(ca.r AS DECIMAL(38,2)) AS category_revenue,
       CAST(ch.r AS DECIMAL(38,2)) AS channel_revenue,
       (u.n = st.n AND u.n = ca.n AND u.n = ch.n AND u.r = st.r AND u.r = ca.r AND u.r = ch.r) AS totals_agree
FROM u, st, ca, ch
