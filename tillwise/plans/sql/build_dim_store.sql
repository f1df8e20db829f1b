SELECT store_id, store_name, city, region FROM dim_store
