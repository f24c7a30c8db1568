SELECT 'raw_data/' || right(date_text, 4) || '/' || date_text || '.parquet' AS location,
       session_date, count(*) AS row_count, count(DISTINCT index_code) AS index_count,
       sum(quantity)::BIGINT AS total_quantity
FROM history GROUP BY ALL
