SELECT index_code, session_date, ticker, company, share_class, quantity, weight_pct, sector,
       sector_weight_pct, sector_cum_weight_pct, count(*) OVER holding AS copies
FROM held
WINDOW holding AS (PARTITION BY index_code, session_date, ticker)
QUALIFY row_number() OVER (
    holding ORDER BY landed_at DESC, quantity DESC NULLS LAST, weight_pct DESC NULLS LAST,
                     company DESC NULLS LAST, sector DESC NULLS LAST, share_class DESC NULLS LAST,
                     sector_weight_pct DESC NULLS LAST, sector_cum_weight_pct DESC NULLS LAST) = 1
