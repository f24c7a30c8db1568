WITH levels AS (
    SELECT index_code, ticker, session_date, date_trunc('month', session_date)::DATE AS month_start,
           max(weight_pct) / max(quantity) AS price
    FROM weighted WHERE quantity > 0 AND weight_pct > 0 GROUP BY ALL
)
SELECT index_code, ticker, month_start, count(*) AS session_count,
       last(price ORDER BY session_date) / first(price ORDER BY session_date) AS growth_factor,
       min(price / peak) AS worst_factor
FROM (SELECT *, max(price) OVER (
                 PARTITION BY index_code, ticker, month_start ORDER BY session_date) AS peak
      FROM levels)
GROUP BY ALL HAVING count(*) >= 2
