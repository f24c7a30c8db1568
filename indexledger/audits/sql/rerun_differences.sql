WITH fresh AS (
    SELECT object_key, ticker, count(*) AS n, max(quantity) AS quantity
    FROM (SELECT * FROM rerun_rows
          QUALIFY landed_at = max(landed_at) OVER (PARTITION BY object_key))
    WHERE ticker IS NOT NULL GROUP BY ALL
),
stored AS (
    SELECT object_key, ticker, count(*) AS n, max(quantity) AS quantity FROM snapshot_rows
    WHERE ticker IS NOT NULL AND object_key IN (SELECT object_key FROM rerun_rows) GROUP BY ALL
)
SELECT object_key, ticker,
       CASE WHEN stored.n IS NULL THEN 'added'
            WHEN fresh.n IS NULL THEN 'removed'
            WHEN stored.quantity IS DISTINCT FROM fresh.quantity THEN 'quantity'
            WHEN stored.n <> fresh.n THEN 'copies' END AS change_type,
       coalesce(stored.n, 0) AS old_rows, coalesce(fresh.n, 0) AS new_rows,
       stored.quantity AS old_quantity, fresh.quantity AS new_quantity
FROM stored FULL JOIN fresh USING (object_key, ticker) WHERE change_type IS NOT NULL
