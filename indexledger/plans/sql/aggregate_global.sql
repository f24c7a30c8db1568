SELECT count(*) AS row_count, count(quantity) AS count_quantity,
       sum(quantity)::DECIMAL(38, 0) AS sum_quantity, min(quantity) AS min_quantity,
       max(quantity) AS max_quantity, avg(quantity) AS avg_quantity,
       count(DISTINCT index_code) AS distinct_indexes, count(DISTINCT ticker) AS distinct_tickers,
       count(DISTINCT company) AS distinct_companies
FROM snapshot_rows
