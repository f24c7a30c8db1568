SELECT session_date, company,
       sum(if(kind = 'ON', shares, 0))::BIGINT AS common_quantity,
       sum(if(kind LIKE 'PN%', shares, 0))::BIGINT AS preferred_quantity,
       sum(if(kind = 'UNT', shares, 0))::BIGINT AS unit_quantity,
       sum(if(kind IN ('ON', 'UNT') OR kind LIKE 'PN%', 0, shares))::BIGINT AS other_quantity,
       sum(shares)::BIGINT AS total_quantity, count(DISTINCT ticker) AS ticker_count
FROM (SELECT *, split_part(share_class, ' ', 1) AS kind, coalesce(quantity, 0) AS shares
      FROM history)
GROUP BY ALL
