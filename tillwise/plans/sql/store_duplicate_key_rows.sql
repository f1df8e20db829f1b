, k AS (SELECT store_id, count(*) AS n FROM clean_stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)
SELECT s.store_id, s.store_name, s.city, s.region, CAST(k.n AS BIGINT) AS key_rows
FROM clean_stores s JOIN k ON s.store_id = k.store_id
