SELECT * FROM refined QUALIFY dense_rank() OVER (ORDER BY session_date) <= 2
