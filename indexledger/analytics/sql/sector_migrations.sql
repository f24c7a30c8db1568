WITH majorities AS (
    SELECT ticker, session_date, sector, count(DISTINCT index_code) AS index_count
    FROM held WHERE sector IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY ticker, session_date ORDER BY index_count DESC, sector) = 1
)
SELECT ticker, session_date, lag(session_date) OVER w AS previous_date,
       lag(sector) OVER w AS old_sector, sector AS new_sector, index_count
FROM majorities WINDOW w AS (PARTITION BY ticker ORDER BY session_date)
QUALIFY old_sector <> new_sector
