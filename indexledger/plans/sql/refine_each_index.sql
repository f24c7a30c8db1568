WITH own_dates AS (
    SELECT *, lag(session_date) OVER w AS previous_date
    FROM (SELECT DISTINCT index_code, session_date FROM history)
    WINDOW w AS (PARTITION BY index_code ORDER BY session_date)
    QUALIFY lead(session_date) OVER w IS NULL
),
own_totals AS (
    SELECT index_code, session_date, nullif(company, '') AS company, sector,
           sum(quantity)::BIGINT AS quantity
    FROM history GROUP BY 1, 2, 3, 4
)
SELECT d.*, t.company, t.sector, t.quantity AS total_quantity, p.quantity AS previous_quantity,
       if(p.quantity IS NULL, 0, t.quantity - p.quantity) AS quantity_change
FROM own_dates d
JOIN own_totals t ON t.index_code = d.index_code AND t.session_date = d.session_date
LEFT JOIN own_totals p
  ON p.index_code = d.index_code AND p.session_date = d.previous_date
 AND p.company = t.company AND p.sector = t.sector
