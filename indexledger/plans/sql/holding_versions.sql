WITH states AS (
    SELECT index_code, session_date, ticker,
           max(company) AS company, max(sector) AS sector, max(quantity) AS quantity
    FROM held GROUP BY ALL
),
runs AS (
    SELECT *, session_no - row_number() OVER (
               PARTITION BY index_code, ticker, company, sector, quantity ORDER BY session_date
           ) AS run
    FROM states JOIN index_sessions USING (index_code, session_date)
)
SELECT index_code, ticker, min(session_date) AS valid_from,
       if(bool_or(next_date IS NULL), NULL, max(next_date)) AS valid_to,
       bool_or(next_date IS NULL) AS is_current, company, sector, quantity
FROM runs GROUP BY index_code, ticker, company, sector, quantity, run
