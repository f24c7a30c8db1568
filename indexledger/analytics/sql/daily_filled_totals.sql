SELECT company, session_date + age_days AS calendar_date, session_date AS source_date,
       total_quantity, age_days
FROM (SELECT *, unnest(range(8))::INT AS age_days FROM daily_totals)
WHERE calendar_date <= (SELECT max(session_date) FROM daily_totals)
QUALIFY age_days = min(age_days) OVER (PARTITION BY company, calendar_date)
