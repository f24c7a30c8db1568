SELECT strftime(session_date, '%d-%m-%Y') AS "Data", company AS empresa, sector AS "Setor",
       total_quantity AS quantidade_total, previous_quantity AS quantidade_total_previous,
       quantity_change AS diff_quantidade
FROM refined WHERE session_date = (SELECT max(session_date) FROM history)
