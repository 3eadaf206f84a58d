SELECT *, reason IN ('novo', 'origem mudou', 'conversao mudou') AS upload
FROM (
    SELECT m.family_key, m.period,
           CASE WHEN m.folder <> usual_folder AND EXISTS (
                    SELECT 1 FROM months o WHERE o.url = m.url AND o.family_key <> m.family_key
                ) THEN 'excluded'
                WHEN file_id IS NULL THEN 'no_source'
                WHEN e.entry_key IS NULL THEN 'novo'
                WHEN e.source_sha256 <> digest THEN 'origem mudou'
                WHEN NOT has_recipe THEN 'conversao mudou'
                ELSE 'inalterado' END AS reason
    FROM sourced_months m
    JOIN usual_folders USING (family_key)
    LEFT JOIN entries e ON e.entry_key = m.entry_key
)
