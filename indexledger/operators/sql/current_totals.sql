SELECT session_date, company, sector, quantity AS total_quantity
FROM totals WHERE session_date = (SELECT max(session_date) FROM sessions)
