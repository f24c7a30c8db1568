WITH notified AS (
    SELECT object_key,
           count(DISTINCT event_id) FILTER (event_name = 'created') AS created,
           count(DISTINCT event_id) FILTER (event_name = 'removed') AS removed,
           bool_or(event_name = 'removed' AND NOT EXISTS (
               SELECT 1 FROM upload_events later
               WHERE later.object_key = e.object_key AND later.event_name = 'created'
                 AND later.event_time > e.event_time)) AS is_gone
    FROM upload_events e WHERE object_key IS NOT NULL GROUP BY 1
),
stored AS (
    SELECT object_key, count(DISTINCT landed_at) AS landings, count(*) AS stored_rows
    FROM uploads GROUP BY 1
)
SELECT object_key, coalesce(created, 0) AS created_events, coalesce(removed, 0) AS removed_events,
       coalesce(landings, 0) AS uploads, coalesce(stored_rows, 0) AS row_count,
       CASE WHEN NOT ends_with(object_key, '.parquet') THEN 'foreign'
            WHEN is_gone THEN 'removed'
            WHEN landings IS NULL THEN 'no_rows'
            WHEN created_events < landings THEN 'missed_trigger'
            WHEN created_events > landings THEN 'extra_trigger'
            ELSE 'ok' END AS status
FROM notified FULL JOIN stored USING (object_key)
