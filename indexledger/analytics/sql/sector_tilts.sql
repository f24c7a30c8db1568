WITH members AS (
    SELECT index_code, session_date, date_trunc('month', session_date)::DATE AS month_start,
           ticker, max(weight_pct) AS weight, max(sector) AS sector
    FROM weighted GROUP BY ALL
),
averages AS (
    SELECT index_code, month_start, sector, peers, sum(weight) / max(dates) AS avg_weight_pct
    FROM (SELECT *,
                 count(DISTINCT session_date) OVER (PARTITION BY index_code, month_start) AS dates,
                 count(DISTINCT index_code) OVER (PARTITION BY month_start) AS peers
          FROM members)
    GROUP BY ALL
)
SELECT index_code, month_start, sector, avg_weight_pct,
       sum(avg_weight_pct) OVER (PARTITION BY month_start, sector) / peers AS peer_weight_pct,
       avg_weight_pct / nullif(peer_weight_pct, 0) AS tilt
FROM averages
