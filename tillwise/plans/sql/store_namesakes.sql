SELECT store_name, city, list_sort(list(DISTINCT store_id)) AS store_ids
FROM dim_store WHERE store_id IS NOT NULL
GROUP BY store_name, city
HAVING count(DISTINCT store_id) > 1
