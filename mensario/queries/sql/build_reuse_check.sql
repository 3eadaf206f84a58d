SELECT family_key, period,
       CASE WHEN b.entry_key IS NULL THEN 'no_record'
            WHEN source_sha256 <> digest THEN 'source_changed'
            WHEN NOT has_recipe THEN 'recipe_changed'
            WHEN listed_bytes IS NULL THEN 'file_missing'
            WHEN listed_bytes <> parquet_bytes THEN 'size_differs'
            ELSE 'reusable' END AS verdict,
       if(verdict = 'reusable', row_count, 0) AS saved_rows,
       if(verdict = 'reusable', parquet_bytes, 0) AS saved_bytes
FROM sourced_months m LEFT JOIN builds b ON b.entry_key = m.entry_key
WHERE cached
