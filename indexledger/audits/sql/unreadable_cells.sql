SELECT view_name, page_id, row_no, column_name, index_code, session_date, cell_text
FROM (SELECT *, unnest(['quantity_text', 'weight_text', 'cum_weight_text']) AS column_name,
             unnest([quantity_text, weight_text, cum_weight_text]) AS cell_text,
             unnest([quantity, weight, cum_weight]) AS number
      FROM body_cells)
WHERE cell_text IS NOT NULL AND number IS NULL
