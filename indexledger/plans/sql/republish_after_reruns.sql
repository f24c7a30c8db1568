WITH corrected AS (
    SELECT *, dense_rank() OVER (ORDER BY session_date) AS session_no
    FROM (SELECT session_date, nullif(company, '') AS company, sector,
                 sum(quantity)::BIGINT AS quantity
          FROM surviving_uploads WHERE session_date IS NOT NULL GROUP BY 1, 2, 3)
)
SELECT t.session_date, t.company, t.sector,
       t.quantity AS total_quantity, p.quantity AS previous_quantity,
       if(p.quantity IS NULL, 0, t.quantity - p.quantity) AS quantity_change
FROM corrected t
LEFT JOIN corrected p
  ON p.session_no = t.session_no - 1 AND p.company = t.company AND p.sector = t.sector
