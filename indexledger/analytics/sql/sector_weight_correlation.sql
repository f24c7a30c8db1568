WITH sector_weights AS (
    SELECT index_code, sector, sum(weight) AS weight,
           dense_rank() OVER (PARTITION BY index_code ORDER BY session_date) AS session_no
    FROM (SELECT index_code, session_date, sector, ticker, max(weight_pct) AS weight
          FROM weighted WHERE sector IS NOT NULL GROUP BY ALL)
    GROUP BY index_code, session_date, sector
),
moves AS (
    SELECT w.index_code, w.session_no, w.sector, round(w.weight - p.weight, 3) AS step
    FROM sector_weights w
    JOIN sector_weights p
      ON p.index_code = w.index_code AND p.sector = w.sector AND p.session_no = w.session_no - 1
)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS observation_count,
       CASE WHEN min(a.step) < max(a.step) AND min(b.step) < max(b.step)
            THEN corr(a.step, b.step) END AS correlation
FROM moves a JOIN moves b USING (index_code, session_no)
WHERE a.sector < b.sector GROUP BY 1, 2 HAVING count(*) >= 30
