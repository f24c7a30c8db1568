WITH companies AS (
    SELECT index_code, session_date, sum(weight) AS weight
    FROM (SELECT index_code, session_date, company, ticker, max(weight_pct) AS weight
          FROM weighted WHERE company IS NOT NULL AND weight_pct > 0 GROUP BY ALL)
    GROUP BY index_code, session_date, company
)
SELECT index_code, session_date, count(*) AS company_count, max(part) AS top1_share,
       sum(part) FILTER (place <= 10) AS top10_share, sum(part * part) AS herfindahl,
       1 / herfindahl AS effective_companies
FROM (SELECT *, weight / sum(weight) OVER w AS part,
             row_number() OVER (w ORDER BY weight DESC) AS place
      FROM companies WINDOW w AS (PARTITION BY index_code, session_date))
GROUP BY 1, 2
