SELECT file_path, p.family_key, p.period,
       size_bytes AS listed_bytes, parquet_bytes AS recorded_bytes,
       CASE WHEN p.family_key IS NULL THEN 'foreign'
            WHEN size_bytes IS NULL THEN 'missing_file'
            WHEN entry_key IS NULL THEN 'orphan'
            WHEN parquet_bytes IS NULL THEN 'size_unknown'
            WHEN parquet_bytes <> size_bytes THEN 'size_differs'
            ELSE 'ok' END AS state
FROM repo_files FULL JOIN entries USING (file_path) LEFT JOIN data_paths p USING (file_path)
