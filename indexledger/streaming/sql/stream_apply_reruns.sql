SELECT object_key, landed_at, from_rerun, count(*) AS row_count,
       count(DISTINCT ticker) AS ticker_count, sum(quantity)::BIGINT AS total_quantity
FROM surviving_uploads GROUP BY ALL
