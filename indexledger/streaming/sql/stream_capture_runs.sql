WITH pauses AS (
    SELECT index_code, stored_at, view_name,
           stored_at - lag(stored_at) OVER (PARTITION BY index_code ORDER BY stored_at) AS pause
    FROM index_pages
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE)
                  OVER (PARTITION BY index_code ORDER BY stored_at) AS run
    FROM pauses
)
SELECT index_code, min(stored_at) AS run_start, max(stored_at) AS run_end, count(*) AS page_count,
       count(*) FILTER (view_name = 'ticker') AS ticker_pages,
       count(*) FILTER (view_name = 'sector') AS sector_pages,
       ticker_pages > 0 AND sector_pages > 0 AS has_both_views
FROM numbered GROUP BY index_code, run
