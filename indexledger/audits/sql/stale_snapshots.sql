WITH contents AS (
    SELECT index_code, session_date,
           list((ticker, quantity, weight_pct) ORDER BY ticker, quantity, weight_pct) AS content
    FROM (SELECT DISTINCT index_code, session_date, ticker, quantity, weight_pct FROM history)
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(session_date) OVER w AS previous_date,
           content IS NOT DISTINCT FROM lag(content) OVER w AS is_stale
    FROM contents WINDOW w AS (PARTITION BY index_code ORDER BY session_date)
)
SELECT index_code, session_date, previous_date,
       (SELECT max(c.session_date) FROM compared c
        WHERE c.index_code = s.index_code AND c.session_date < s.session_date AND NOT c.is_stale)
           AS unchanged_since,
       len(content) AS entry_count
FROM compared s WHERE is_stale
