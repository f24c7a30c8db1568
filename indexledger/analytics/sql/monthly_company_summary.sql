WITH monthly AS (
    SELECT company, date_trunc('month', session_date)::DATE AS month_start,
           count(*) AS session_count,
           first(total_quantity ORDER BY session_date) AS open_quantity,
           last(total_quantity ORDER BY session_date) AS close_quantity,
           min(total_quantity) AS low_quantity, max(total_quantity) AS high_quantity,
           avg(total_quantity) AS avg_quantity
    FROM daily_totals GROUP BY ALL
)
SELECT m.*, m.close_quantity - p.close_quantity AS month_change
FROM monthly m
LEFT JOIN monthly p ON p.company = m.company AND p.month_start + INTERVAL 1 MONTH = m.month_start
