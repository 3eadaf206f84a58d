SELECT o.file_path, o.family_key, o.period, o.size_bytes,
       CASE WHEN m.file_path IS NULL THEN 'no_resource'
            WHEN registered IS NOT NULL OR cached THEN 'adoptable'
            ELSE 'needs_download' END AS outcome,
       CASE WHEN registered IS NOT NULL THEN 'registry'
            WHEN cached THEN 'cache'
            WHEN NOT cached THEN 'indisponivel' END AS digest_origin,
       coalesce(registered, if(cached, digest, NULL)) AS source_sha256
FROM orphans o LEFT JOIN sourced_months m ON m.file_path = o.file_path
