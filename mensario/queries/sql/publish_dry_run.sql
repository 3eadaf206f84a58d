SELECT m.family_key, m.period, m.file_path,
       NOT coalesce(cached AND e.source_sha256 = digest AND has_recipe, false) AS upload,
       CASE WHEN NOT cached THEN 'fonte nao baixada'
            WHEN e.entry_key IS NULL THEN 'novo'
            WHEN e.source_sha256 <> digest THEN 'origem mudou'
            WHEN NOT has_recipe THEN 'conversao mudou'
            ELSE 'inalterado' END AS reason
FROM sourced_months m LEFT JOIN entries e ON e.entry_key = m.entry_key
