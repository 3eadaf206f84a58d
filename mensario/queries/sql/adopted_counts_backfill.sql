SELECT entry_key, if(h.row_count IS NULL, 'not_held', 'filled') AS outcome,
       coalesce(e.row_count, h.row_count) AS row_count,
       coalesce(e.column_count, h.column_count) AS column_count, adopted
FROM entries e LEFT JOIN held_months h USING (file_path)
WHERE e.row_count IS NULL OR e.column_count IS NULL
