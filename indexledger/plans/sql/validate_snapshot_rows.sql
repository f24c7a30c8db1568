SELECT object_key, index_code, date_text, ticker, company, sector, quantity, weight_pct,
       CASE WHEN session_date IS NULL THEN 'bad_date'
            WHEN ticker IS NULL OR ticker = '' THEN 'no_ticker'
            WHEN company IS NULL OR company = '' THEN 'no_company'
            WHEN sector IS NULL OR sector = '' THEN 'no_sector'
            WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity'
            WHEN weight_pct IS NULL OR isnan(weight_pct) OR weight_pct < 0 OR weight_pct > 100
                THEN 'bad_weight' END AS reason
FROM uploads WHERE NOT from_rerun AND reason IS NOT NULL
