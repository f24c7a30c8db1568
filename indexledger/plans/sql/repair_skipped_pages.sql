WITH collected AS (
    SELECT index_code, session_date, ticker, max(company) AS company, max(sector) AS sector,
           max(quantity) AS quantity,
           max(weight_pct) FILTER (WHERE weight_pct BETWEEN 0 AND 100) AS weight_pct
    FROM held GROUP BY ALL
),
judged AS (
    SELECT index_code, session_date, round(coalesce(sum(weight_pct), 0), 3) >= 99.9 AS complete
    FROM collected GROUP BY 1, 2
),
short AS (
    SELECT s.index_code, s.session_date,
           max(c.session_date) FILTER (WHERE c.session_date < s.session_date) AS earlier,
           min(c.session_date) FILTER (WHERE c.session_date > s.session_date) AS later
    FROM judged s JOIN judged c USING (index_code) WHERE c.complete AND NOT s.complete GROUP BY 1, 2
)
SELECT *, session_date AS source_date FROM collected
UNION ALL
SELECT e.* REPLACE (s.session_date AS session_date), e.session_date
FROM short s
JOIN collected e ON e.index_code = s.index_code AND e.session_date = s.earlier
JOIN collected l ON l.index_code = s.index_code AND l.session_date = s.later AND l.ticker = e.ticker
ANTI JOIN collected own
  ON own.index_code = s.index_code AND own.session_date = s.session_date AND own.ticker = e.ticker
