WITH landings AS (
    SELECT session_date, min(landed_at) AS first_landed FROM history GROUP BY ALL
),
runs AS (
    SELECT event_time AS run_at, list(DISTINCT session_date ORDER BY session_date DESC) AS seen
    FROM upload_events JOIN landings ON first_landed <= event_time
    WHERE event_name = 'created' GROUP BY ALL
),
standing AS (
    SELECT run_at, seen[1] AS newest, seen[2] AS second_newest FROM runs
    QUALIFY run_at = max(run_at) OVER (PARTITION BY seen[1])
),
seen_totals AS (
    SELECT run_at, session_date, session_date = newest AS is_newest,
           nullif(company, '') AS company, sector, sum(quantity)::BIGINT AS quantity
    FROM (SELECT *, unnest([newest, second_newest]) AS session_date FROM standing)
    JOIN history USING (session_date)
    WHERE landed_at <= run_at GROUP BY 1, 2, 3, 4, 5
)
SELECT t.session_date, t.company, t.sector,
       t.quantity AS total_quantity, p.quantity AS previous_quantity,
       if(p.quantity IS NULL, 0, t.quantity - p.quantity) AS quantity_change, t.run_at
FROM seen_totals t
LEFT JOIN (SELECT * FROM seen_totals WHERE NOT is_newest) p
  ON p.run_at = t.run_at AND p.company = t.company AND p.sector = t.sector
WHERE t.is_newest
