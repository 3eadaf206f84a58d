SELECT b.entry_key, b.file_path,
       CASE WHEN e.entry_key IS NULL THEN 'unpublished'
            WHEN e.source_sha256 <> b.source_sha256 THEN 'source_differs'
            WHEN NOT (e.has_recipe AND b.has_recipe) THEN 'old_recipe'
            WHEN listed_bytes IS NULL THEN 'already_gone'
            ELSE 'deleted' END AS verdict,
       if(verdict = 'deleted', listed_bytes, 0) AS freed_bytes,
       freed_bytes > 0 AS counted
FROM builds b LEFT JOIN entries e ON e.entry_key = b.entry_key
