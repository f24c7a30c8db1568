"""Reports on the snapshot history: companies, memberships, weights, sectors and networks.

Each report takes the history as a DataFrame with a `session_date` or `date_text` column.
"""
