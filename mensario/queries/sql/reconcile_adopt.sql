SELECT * EXCLUDE (family_key, period, file_path, has_recipe), NULL::VARCHAR AS digest_origin
FROM entries
UNION ALL
SELECT entry_key, coalesce(registered, digest), url, resource_id, NULL, NULL, o.size_bytes,
       'v1|dtype=str|compression=zstd|period=str', true,
       CASE WHEN registered IS NOT NULL THEN 'registry' WHEN cached THEN 'cache' ELSE 'download' END
FROM orphans o JOIN sourced_months USING (file_path)
WHERE coalesce(registered, digest) IS NOT NULL
