SELECT index_code, session_date, count(*) FILTER (from_end > 2) AS body_rows,
       count(*) FILTER (from_end > 2 AND quantity IS NULL) AS unread_rows,
       coalesce(sum(quantity) FILTER (from_end > 2), 0)::BIGINT AS body_quantity,
       max(quantity) FILTER (from_end = 2) AS stated_quantity,
       body_quantity - stated_quantity AS difference,
       CASE sign(difference) WHEN 0 THEN 'ok' WHEN -1 THEN 'short' WHEN 1 THEN 'over'
            ELSE 'unknown' END AS status
FROM cells WHERE view_name = 'ticker' GROUP BY 1, 2
