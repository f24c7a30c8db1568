WITH issuers AS (
    SELECT ticker, min(kin) AS of_ticker FROM related_tickers GROUP BY 1
),
names AS (
    SELECT DISTINCT company, of_ticker AS of_name FROM ticker_names JOIN issuers USING (ticker)
),
issuer_totals AS (
    SELECT session_date, coalesce(of_ticker, of_name) AS issuer_id,
           sum(quantity)::BIGINT AS quantity
    FROM history LEFT JOIN issuers USING (ticker) LEFT JOIN names USING (company)
    GROUP BY ALL
)
SELECT t.session_date, t.issuer_id, t.quantity AS total_quantity, p.quantity AS previous_quantity,
       if(p.quantity IS NULL, 0, t.quantity - p.quantity) AS quantity_change
FROM issuer_totals t
JOIN sessions s ON s.session_date = t.session_date
LEFT JOIN issuer_totals p ON p.session_date = s.previous_date AND p.issuer_id = t.issuer_id
