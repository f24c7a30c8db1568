SELECT *, (count(*) OVER recent)::INT AS sample_size, avg(weight_pct) OVER recent AS avg_weight,
       min(weight_pct) OVER recent AS min_weight, max(weight_pct) OVER recent AS max_weight,
       stddev_samp(weight_pct) OVER recent AS stddev_weight
FROM (SELECT index_code, ticker, session_date, max(weight_pct) AS weight_pct
      FROM weighted GROUP BY ALL)
WINDOW recent AS (PARTITION BY index_code, ticker ORDER BY session_date ROWS 19 PRECEDING)
