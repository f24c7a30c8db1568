WITH present AS (
    SELECT DISTINCT index_code, session_date, session_date AS seen FROM history
),
due AS (
    SELECT index_code, session_date
    FROM (SELECT index_code, min(session_date) AS first_date FROM present GROUP BY ALL)
    JOIN sessions ON session_date >= first_date
),
marked AS (
    SELECT *, max(seen) OVER (PARTITION BY index_code ORDER BY session_date) AS last_seen,
           min(seen) OVER (PARTITION BY index_code ORDER BY session_date DESC) AS resumed_on
    FROM due LEFT JOIN present USING (index_code, session_date)
)
SELECT index_code, min(session_date) AS gap_start, max(session_date) AS gap_end,
       count(*) AS missed_sessions, last_seen, resumed_on
FROM marked WHERE seen IS NULL GROUP BY ALL
