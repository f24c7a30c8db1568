SELECT * EXCLUDE (session_date) FROM surviving_uploads
