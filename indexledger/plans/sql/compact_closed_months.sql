SELECT if(closed, date_trunc('month', session_date)::DATE, session_date) AS period_start,
       if(closed, 'month', 'day') AS period,
       count(DISTINCT session_date) AS session_count, count(*) AS row_count,
       count(DISTINCT index_code) AS index_count, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, last_day(session_date) < (SELECT max(previous_date) FROM sessions) AS closed
      FROM history)
GROUP BY 1, 2
