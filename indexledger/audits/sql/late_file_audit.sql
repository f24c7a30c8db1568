WITH files AS (
    SELECT object_key, index_code, session_date, date_text, landed_at, count(*) AS row_count
    FROM history GROUP BY ALL
)
SELECT * FROM (
    SELECT object_key, index_code, session_date, landed_at, row_count,
           (landed_at::DATE - session_date)::INT AS delay_days,
           NOT ends_with(object_key, date_text || '.parquet') AS misnamed,
           EXISTS (SELECT 1 FROM files o
                   WHERE o.index_code = f.index_code AND o.session_date > f.session_date
                     AND o.landed_at < f.landed_at) AS overtaken
    FROM files f)
WHERE misnamed OR overtaken OR delay_days <> 0
