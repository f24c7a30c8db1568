SELECT index_code, session_date, view_name, count(page_id) AS page_count,
       max(page_no) AS last_page_no,
       if(last_page_no >= 1, last_page_no - count(DISTINCT page_no) FILTER (page_no >= 1), 0)
           AS missing_pages,
       page_count - count(DISTINCT page_no) AS repeated_pages,
       count(page_id) FILTER (html IS NULL OR html = '') AS blank_pages,
       page_count > 0 AND missing_pages = 0 AND repeated_pages = 0 AND blank_pages = 0 AS is_clean
FROM (SELECT DISTINCT index_code, session_date, unnest(['ticker', 'sector']) AS view_name
      FROM index_pages)
LEFT JOIN index_pages USING (index_code, session_date, view_name)
GROUP BY 1, 2, 3
