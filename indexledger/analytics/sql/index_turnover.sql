WITH members AS (
    SELECT index_code, session_date, ticker, max(weight_pct) AS weight, max(quantity) AS quantity
    FROM weighted GROUP BY ALL
),
steps AS (
    SELECT *,
           lag(session_date) OVER (PARTITION BY index_code ORDER BY session_date) AS previous_date
    FROM (SELECT DISTINCT index_code, session_date FROM members) QUALIFY previous_date IS NOT NULL
),
later AS (
    SELECT * FROM steps JOIN members USING (index_code, session_date)
),
earlier AS (
    SELECT s.*, ticker, weight, quantity
    FROM steps s JOIN members m ON m.index_code = s.index_code AND m.session_date = s.previous_date
)
SELECT index_code, session_date, previous_date,
       count(*) FILTER (earlier.weight IS NULL) AS joined_count,
       count(*) FILTER (later.weight IS NULL) AS left_count,
       count(*) FILTER (later.quantity <> earlier.quantity) AS resized_count,
       round(sum(abs(coalesce(later.weight, 0) - coalesce(earlier.weight, 0))) / 2, 4)
           AS turnover_pct
FROM later FULL JOIN earlier USING (index_code, session_date, previous_date, ticker) GROUP BY ALL
