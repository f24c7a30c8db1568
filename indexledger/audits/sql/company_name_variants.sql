SELECT *, first(company) OVER (PARTITION BY name_key ORDER BY row_count DESC, company)
              AS preferred_name
FROM (SELECT company,
             upper(regexp_replace(strip_accents(company), '[^A-Za-z0-9]', '', 'g')) AS name_key,
             count(*) AS row_count
      FROM snapshot_rows GROUP BY ALL)
WHERE name_key <> '' QUALIFY count(*) OVER (PARTITION BY name_key) > 1
