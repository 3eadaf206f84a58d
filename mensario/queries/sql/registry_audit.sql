SELECT registry_key, nullif(source_sha256, '') AS registered_sha256, digest AS actual_sha256,
       CASE WHEN digest IS NULL THEN 'file_gone'
            WHEN registered_sha256 IS NULL THEN 'unregistered'
            WHEN registered_sha256 = digest THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM digest_registry
FULL JOIN (
    SELECT file_uri[7:] AS registry_key, digest FROM files WHERE starts_with(file_uri, 'files/')
) USING (registry_key)
