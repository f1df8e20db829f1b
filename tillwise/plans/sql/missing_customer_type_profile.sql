SELECT store_id, channel, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(count(*) FILTER (WHERE customer_type = 'Member') AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE customer_type = 'Walk-In') AS BIGINT) AS walk_ins,
       CAST(count(*) FILTER (WHERE customer_type IS NULL) AS BIGINT) AS unknown,
       CAST(count(*) FILTER (WHERE customer_type IS NOT NULL AND customer_type NOT IN ('Member', 'Walk-In')) AS BIGINT) AS other
FROM fact GROUP BY store_id, channel
