SELECT date_trunc('hour', event_time) AS hour_start, event_name, count(*) AS event_count,
       count(*) FILTER (ends_with(object_key, '.parquet')) AS snapshot_events,
       sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM upload_events) GROUP BY ALL
