SELECT *, (row_number() OVER ranking)::INT AS weight_rank,
       round(sum(coalesce(weight_pct, 0)) OVER ranking, 3) AS running_weight_pct
FROM (SELECT index_code, ticker, session_date,
             max(company) AS company, max(sector) AS sector, max(quantity) AS quantity,
             max(weight_pct) FILTER (weight_pct BETWEEN 0 AND 100) AS weight_pct
      FROM held JOIN index_sessions USING (index_code, session_date)
      WHERE next_date IS NULL GROUP BY ALL)
WINDOW ranking AS (PARTITION BY index_code ORDER BY weight_pct DESC NULLS LAST, ticker)
