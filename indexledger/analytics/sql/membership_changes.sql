WITH members AS (
    SELECT index_code, session_date, previous_date, next_date, ticker,
           max(company) AS company, max(quantity) AS quantity
    FROM held JOIN index_sessions USING (index_code, session_date) GROUP BY ALL
)
SELECT index_code, session_date, ticker, previous_date,
       if(EXISTS (SELECT 1 FROM members o
                  WHERE o.index_code = m.index_code AND o.ticker = m.ticker
                    AND o.session_date < m.session_date), 'returned', 'joined') AS change_type,
       company, quantity
FROM members m
ANTI JOIN members p
  ON p.index_code = m.index_code AND p.ticker = m.ticker AND p.session_date = m.previous_date
WHERE previous_date IS NOT NULL
UNION ALL
SELECT index_code, next_date, ticker, session_date, 'left', company, quantity
FROM members m
ANTI JOIN members n
  ON n.index_code = m.index_code AND n.ticker = m.ticker AND n.session_date = m.next_date
WHERE next_date IS NOT NULL
