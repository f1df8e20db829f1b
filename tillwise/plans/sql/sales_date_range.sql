SELECT min(txn_date) AS min_date, max(txn_date) AS max_date FROM fact
