SELECT sector, count(*) AS row_count, count(DISTINCT company) AS company_count,
       count(*) FILTER (quantity_change > 0) AS increases,
       count(*) FILTER (quantity_change < 0) AS decreases,
       sum(coalesce(quantity_change, 0))::BIGINT AS net_change
FROM refined WHERE session_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' GROUP BY ALL
