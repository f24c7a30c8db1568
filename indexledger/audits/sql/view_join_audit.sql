SELECT index_code, session_date, ticker,
       count(*) FILTER (view_name = 'ticker') AS ticker_rows,
       count(*) FILTER (view_name = 'sector') AS sector_rows,
       if(ticker IS NULL, 0, ticker_rows * sector_rows) AS joined_rows,
       CASE WHEN ticker IS NULL THEN 'null_ticker'
            WHEN sector_rows = 0 THEN 'ticker_only'
            WHEN ticker_rows = 0 THEN 'sector_only'
            WHEN joined_rows > 1 THEN 'multiplied'
            WHEN max(weight_text) FILTER (view_name = 'ticker')
                 IS DISTINCT FROM max(weight_text) FILTER (view_name = 'sector')
                THEN 'weight_differs' END AS problem
FROM body_cells GROUP BY 1, 2, 3 HAVING problem IS NOT NULL
