SELECT file_path, parquet_bytes AS recorded_bytes, size_bytes AS listed_bytes,
       CASE WHEN ends_with(file_path, '.part') THEN 'half_written'
            WHEN entry_key IS NULL THEN 'unindexed'
            WHEN size_bytes IS NULL THEN 'file_missing'
            WHEN size_bytes <> parquet_bytes THEN 'size_differs'
            WHEN NOT has_recipe THEN 'old_recipe'
            ELSE 'intact' END AS state
FROM builds FULL JOIN build_files USING (file_path)
WHERE starts_with(file_path, 'data/')
