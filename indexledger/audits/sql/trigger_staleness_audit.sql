WITH landings AS (
    SELECT session_date, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM history GROUP BY ALL
),
runs AS (
    SELECT event_time AS run_at, list(DISTINCT session_date ORDER BY session_date DESC) AS seen
    FROM upload_events JOIN landings ON first_landed <= event_time
    WHERE event_name = 'created' GROUP BY ALL
),
standing AS (
    SELECT run_at, seen[1] AS session_date, seen[2] AS baseline_date FROM runs
    QUALIFY run_at = max(run_at) OVER (PARTITION BY seen[1])
)
SELECT session_date, previous_date, baseline_date, last_landed, run_at,
       CASE WHEN run_at IS NULL THEN 'never_refined'
            WHEN last_landed > run_at THEN 'incomplete'
            WHEN baseline_date IS DISTINCT FROM previous_date THEN 'wrong_baseline'
            WHEN EXISTS (SELECT 1 FROM history h
                         WHERE h.session_date = baseline_date AND h.landed_at > run_at)
                THEN 'incomplete_baseline'
            ELSE 'ok' END AS status
FROM sessions JOIN landings USING (session_date) LEFT JOIN standing USING (session_date)
