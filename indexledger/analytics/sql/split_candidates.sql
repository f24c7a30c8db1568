WITH members AS (
    SELECT index_code, session_date, ticker, max(quantity)::HUGEINT AS quantity,
           round(max(weight_pct) * 1000) AS weight,
           dense_rank() OVER (PARTITION BY index_code ORDER BY session_date) AS session_no
    FROM weighted WHERE quantity > 0 AND weight_pct > 0 GROUP BY 1, 2, 3
),
compared AS (
    SELECT m.ticker, m.session_date, m.quantity / p.quantity AS ratio,
           2 * greatest(m.quantity, p.quantity) >= 3 * least(m.quantity, p.quantity)
           AND 4 * greatest(m.weight, p.weight) <= 5 * least(m.weight, p.weight) AS signals
    FROM members m
    JOIN members p
      ON p.index_code = m.index_code AND p.ticker = m.ticker AND p.session_no = m.session_no - 1
)
SELECT ticker, session_date, count(*) AS comparing_indexes,
       count(*) FILTER (signals) AS signalling_indexes, median(ratio) FILTER (signals) AS ratio
FROM compared GROUP BY 1, 2 HAVING 2 * signalling_indexes > comparing_indexes
