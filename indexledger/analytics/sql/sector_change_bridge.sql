WITH amounts AS (
    SELECT session_date, company, sector, sum(coalesce(quantity, 0)) AS amount
    FROM history WHERE company IS NOT NULL AND sector IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT session_date, lag(session_date) OVER (ORDER BY session_date) AS previous_date
    FROM (SELECT DISTINCT session_date FROM amounts) QUALIFY previous_date IS NOT NULL
),
later AS (
    SELECT session_date, company, sector, amount AS closing
    FROM steps JOIN amounts USING (session_date)
),
earlier AS (
    SELECT s.session_date, company, sector, amount AS opening
    FROM steps s JOIN amounts a ON a.session_date = s.previous_date
)
SELECT session_date, sector, coalesce(sum(opening), 0)::BIGINT AS opening_quantity,
       count(*) FILTER (opening IS NULL) AS entered_companies,
       coalesce(sum(closing) FILTER (opening IS NULL), 0)::BIGINT AS entered_quantity,
       count(*) FILTER (closing IS NULL) AS left_companies,
       coalesce(sum(opening) FILTER (closing IS NULL), 0)::BIGINT AS left_quantity,
       coalesce(sum(closing - opening), 0)::BIGINT AS continuing_change,
       coalesce(sum(closing), 0)::BIGINT AS closing_quantity
FROM later FULL JOIN earlier USING (session_date, company, sector) GROUP BY ALL
