SELECT index_code, ticker, first_date, last_date,
       max(company) AS company, max(quantity) AS quantity, last_date = newest AS is_member
FROM (SELECT *, min(session_date) OVER holding AS first_date,
             max(session_date) OVER holding AS last_date,
             max(session_date) OVER (PARTITION BY index_code) AS newest
      FROM held WINDOW holding AS (PARTITION BY index_code, ticker))
WHERE session_date = last_date GROUP BY ALL
