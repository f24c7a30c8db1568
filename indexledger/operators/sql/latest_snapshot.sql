SELECT index_code, session_date, ticker, company, share_class, quantity, weight_pct, sector,
       sector_weight_pct, sector_cum_weight_pct
FROM history WHERE session_date = (SELECT max(session_date) FROM sessions)
