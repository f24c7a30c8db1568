SELECT session_date, company, sector, sum(coalesce(quantity, 0))::BIGINT AS reported_quantity,
       (sum(coalesce(quantity, 0)) FILTER (copy_no = 1))::BIGINT AS distinct_quantity,
       reported_quantity - distinct_quantity AS excess_quantity,
       count(*) FILTER (copy_no > 1) AS extra_rows
FROM (SELECT *, row_number() OVER (
                 PARTITION BY index_code, session_date, ticker, company, sector, quantity
             ) AS copy_no
      FROM history)
GROUP BY 1, 2, 3 HAVING extra_rows > 0
