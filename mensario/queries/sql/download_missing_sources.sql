SELECT family_key, period, url, cache_path,
       if(file_id IS NULL, 'download_failed', 'downloaded') AS outcome,
       size_bytes, digest AS source_sha256,
       CASE WHEN file_id IS NULL THEN NULL
            WHEN registered IS NULL THEN 'inserted'
            WHEN registered = digest THEN 'confirmed'
            ELSE 'replaced' END AS registry_action
FROM sourced_months
WHERE NOT cached
