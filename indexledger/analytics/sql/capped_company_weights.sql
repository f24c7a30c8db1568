WITH RECURSIVE companies AS (
    SELECT index_code, company, session_date, sum(weight) AS weight
    FROM (SELECT index_code, session_date, company, ticker, max(weight_pct) AS weight
          FROM weighted WHERE company IS NOT NULL AND weight_pct > 0 GROUP BY ALL)
    GROUP BY 1, 2, 3 QUALIFY session_date = max(session_date) OVER (PARTITION BY index_code)
),
passes AS (
    SELECT index_code, company, session_date, count(*) OVER w AS size, 0 AS pass,
           100 * weight / sum(weight) OVER w AS weight_pct, weight_pct AS capped
    FROM companies WINDOW w AS (PARTITION BY index_code)
    UNION ALL
    SELECT index_code, company, session_date, size, pass + 1, weight_pct,
           if(capped >= 20, 20, capped * (100 - 20 * count(*) FILTER (capped >= 20) OVER w)
                                       / sum(capped) FILTER (capped < 20) OVER w)
    FROM passes WHERE pass < 5 WINDOW w AS (PARTITION BY index_code)
)
SELECT index_code, company, session_date, weight_pct,
       if(size <= 5, 100 / size, capped) AS capped_weight_pct
FROM passes WHERE pass = 5
