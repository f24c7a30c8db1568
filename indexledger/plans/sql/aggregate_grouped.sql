SELECT date_text, sector, count(quantity) AS count_quantity, sum(quantity)::BIGINT AS sum_quantity,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity, avg(quantity) AS avg_quantity,
       median(quantity::DOUBLE) AS median_quantity, stddev_samp(quantity) AS stddev_quantity,
       count(DISTINCT ticker) AS distinct_tickers
FROM snapshot_rows GROUP BY ALL
