SELECT DISTINCT file_id, file_uri, size_bytes, n.resource_id, r.family_key, r.period,
       CASE WHEN n.resource_id IS NULL THEN 'stray'
            WHEN n.resource_id IN (SELECT resource_id FROM months) THEN 'in_use'
            ELSE 'unused' END AS state
FROM files
LEFT JOIN cache_names n ON file_uri = 'files/' || cache_name
LEFT JOIN catalog_resources r ON r.resource_id = n.resource_id
WHERE starts_with(file_uri, 'files/')
