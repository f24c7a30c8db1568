SELECT company, session_date, total_quantity,
       median(total_quantity::DOUBLE) OVER recent AS baseline,
       mad(total_quantity::DOUBLE) OVER recent AS spread
FROM daily_totals
WINDOW recent AS (
    PARTITION BY company ORDER BY session_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 10
    AND abs(total_quantity - baseline) > greatest(5 * spread, abs(baseline) / 4)
