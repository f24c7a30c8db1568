SELECT index_code, max(history.session_date) OVER () AS session_date, ticker, company, share_class,
       quantity, weight_pct, sector, sector_weight_pct, sector_cum_weight_pct,
       history.session_date AS collected_on
FROM history
QUALIFY history.session_date = max(history.session_date) OVER (PARTITION BY index_code)
