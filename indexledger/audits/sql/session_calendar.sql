SELECT session_date, lag(session_date) OVER w AS previous_date,
       lead(session_date) OVER w AS next_date,
       (session_date - lag(session_date) OVER w)::INT AS gap_days,
       (row_number() OVER (ORDER BY session_date DESC))::INT AS recency,
       isodow(session_date) > 5 AS is_weekend,
       count(*) AS row_count, count(DISTINCT index_code) AS index_count
FROM history GROUP BY session_date WINDOW w AS (ORDER BY session_date)
