SELECT 'refined_history' AS context_name, session_date, column_name, count(*) AS row_count,
       count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM (SELECT session_date,
             unnest(['company', 'sector', 'total_quantity', 'previous_quantity', 'quantity_change'])
                 AS column_name,
             unnest([company, sector, total_quantity::TEXT, previous_quantity::TEXT,
                     quantity_change::TEXT]) AS cell
      FROM refined)
GROUP BY ALL
