SELECT company, min(session_date) AS first_date, max(session_date) AS last_date,
       count(DISTINCT session_date) AS session_count, count(*) AS row_count,
       (sum(total_quantity) FILTER (WHERE session_date = newest))::BIGINT AS last_quantity,
       sum(coalesce(quantity_change, 0))::BIGINT AS net_change
FROM (SELECT *, max(session_date) OVER (PARTITION BY company) AS newest FROM refined)
GROUP BY company
