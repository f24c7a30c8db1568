SELECT index_code, session_date, count(*) AS row_count,
       round(coalesce(sum(weight_pct) FILTER (isfinite(weight_pct)), 0), 3) AS weight_sum,
       weight_sum BETWEEN 99.9 AND 100.1 AS adds_up,
       count(DISTINCT sector) AS sector_count,
       count(DISTINCT sector) FILTER (
           isfinite(sector_cum_weight_pct)
           AND abs(sector_cum_weight_pct - coalesce(sector_sum, 0)) > 0.0105) AS sectors_off
FROM (SELECT *, sum(sector_weight_pct) FILTER (isfinite(sector_weight_pct))
                    OVER (PARTITION BY index_code, session_date, sector) AS sector_sum
      FROM history)
GROUP BY 1, 2
