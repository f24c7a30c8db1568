SELECT index_code, ticker,
       (row_number() OVER (PARTITION BY index_code, ticker ORDER BY run))::INT AS spell_no,
       min(session_date) AS first_date, max(session_date) AS last_date,
       count(DISTINCT session_date) AS session_count,
       (last_date - first_date + 1)::INT AS calendar_days, bool_or(next_date IS NULL) AS is_open
FROM (SELECT *, session_no
                - dense_rank() OVER (PARTITION BY index_code, ticker ORDER BY session_date) AS run
      FROM held JOIN index_sessions USING (index_code, session_date))
GROUP BY index_code, ticker, run
