WITH RECURSIVE
uploads AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                 AND NOT ends_with(date_text, '0000')
                THEN try_strptime(date_text, '%d-%m-%Y')::DATE END AS session_date
    FROM (SELECT *, false AS from_rerun FROM snapshot_rows
          UNION ALL
          SELECT *, true FROM rerun_rows)
),
history AS (
    SELECT * FROM uploads WHERE NOT from_rerun AND session_date IS NOT NULL
),
surviving_uploads AS (
    SELECT * FROM uploads
    QUALIFY rank() OVER (PARTITION BY object_key ORDER BY landed_at DESC, from_rerun DESC) = 1
),
sessions AS (
    SELECT session_date, lag(session_date) OVER (ORDER BY session_date) AS previous_date
    FROM (SELECT DISTINCT session_date FROM history)
),
totals AS (
    SELECT session_date, nullif(company, '') AS company, sector, sum(quantity)::BIGINT AS quantity
    FROM history GROUP BY 1, 2, 3
),
refined AS (
    SELECT t.session_date, t.company, t.sector,
           t.quantity AS total_quantity,
           p.quantity AS previous_quantity,
           if(p.quantity IS NULL, 0, t.quantity - p.quantity) AS quantity_change
    FROM totals t
    JOIN sessions s ON s.session_date = t.session_date
    LEFT JOIN totals p
      ON p.session_date = s.previous_date AND p.company = t.company AND p.sector = t.sector
),
daily_totals AS (
    SELECT company, session_date, sum(quantity)::BIGINT AS total_quantity
    FROM history WHERE company IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
),
held AS (
    SELECT * FROM history WHERE ticker IS NOT NULL
),
weighted AS (
    SELECT * FROM held WHERE weight_pct BETWEEN 0 AND 100
),
index_sessions AS (
    SELECT *, lag(session_date) OVER w AS previous_date, lead(session_date) OVER w AS next_date,
           row_number() OVER w AS session_no
    FROM (SELECT DISTINCT index_code, session_date FROM held)
    WINDOW w AS (PARTITION BY index_code ORDER BY session_date)
),
current_members AS (
    SELECT *, count(*) OVER (PARTITION BY index_code) AS size
    FROM (SELECT DISTINCT index_code, ticker
          FROM held JOIN index_sessions USING (index_code, session_date) WHERE next_date IS NULL)
),
overlapping AS (
    SELECT a.index_code AS index_a, b.index_code AS index_b, a.size AS size_a, b.size AS size_b,
           count(*) AS shared_count, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM current_members a
    JOIN current_members b ON a.ticker = b.ticker AND a.index_code < b.index_code
    GROUP BY 1, 2, 3, 4 HAVING jaccard >= 0.5
),
ticker_names AS (
    SELECT DISTINCT ticker, company FROM snapshot_rows WHERE ticker <> '' AND company <> ''
),
related_tickers AS (
    SELECT ticker, ticker AS kin FROM ticker_names
    UNION
    SELECT r.ticker, other.ticker
    FROM related_tickers r
    JOIN ticker_names one ON one.ticker = r.kin
    JOIN ticker_names other USING (company)
),
cells AS (
    SELECT *,
           row_number() OVER (PARTITION BY view_name, page_id ORDER BY row_no DESC) AS from_end,
           CASE WHEN regexp_full_match(replace(quantity_text, '.', ''), '-?[0-9]+')
                THEN try_cast(replace(quantity_text, '.', '') AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(replace(weight_text, '.', ''), '-?[0-9]+(,[0-9]+)?')
                THEN try_cast(translate(weight_text, ',.', '.') AS DOUBLE) END AS weight,
           CASE WHEN regexp_full_match(replace(cum_weight_text, '.', ''), '-?[0-9]+(,[0-9]+)?')
                THEN try_cast(translate(cum_weight_text, ',.', '.') AS DOUBLE) END AS cum_weight
    FROM (SELECT *, 'ticker' AS view_name FROM ticker_cells
          UNION ALL BY NAME
          SELECT *, 'sector' AS view_name FROM sector_cells)
),
body_cells AS (
    SELECT * FROM cells WHERE from_end > 2
),
joined_cells AS (
    SELECT index_code, session_date, ticker, t.company, t.share_class, t.quantity,
           t.weight AS weight_pct, s.sector, s.weight AS sector_weight_pct,
           s.cum_weight AS sector_cum_weight_pct
    FROM body_cells t JOIN body_cells s USING (index_code, session_date, ticker)
    WHERE t.view_name = 'ticker' AND s.view_name = 'sector'
)
