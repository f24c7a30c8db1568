SELECT session_date, if(quantity_change > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY session_date, quantity_change > 0
                           ORDER BY abs(quantity_change) DESC, company, sector))::INT AS move_rank,
       company, sector, total_quantity, quantity_change,
       100 * quantity_change::DOUBLE / nullif(previous_quantity, 0) AS change_pct
FROM refined WHERE quantity_change <> 0 QUALIFY move_rank <= 10
