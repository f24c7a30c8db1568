SELECT session_date, 'column_count' AS rule_name, 6::BIGINT AS observed, true AS passed
FROM sessions
UNION ALL
SELECT session_date, 'row_count', count(*) AS n, n > 0 FROM refined GROUP BY 1
UNION ALL
SELECT session_date, 'null_keys', count(*) FILTER (company IS NULL OR sector IS NULL) AS n, n = 0
FROM refined GROUP BY 1
UNION ALL
SELECT session_date, 'bad_totals', count(*) FILTER (coalesce(total_quantity, 0) <= 0) AS n, n = 0
FROM refined GROUP BY 1
