SELECT r.ticker, min(kin) AS issuer_id, count(DISTINCT kin) AS ticker_count,
       count(DISTINCT company) AS name_count
FROM related_tickers r JOIN ticker_names n ON n.ticker = r.kin GROUP BY 1
