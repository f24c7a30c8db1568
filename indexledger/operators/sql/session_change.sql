SELECT * FROM refined WHERE session_date = (SELECT max(session_date) FROM history)
