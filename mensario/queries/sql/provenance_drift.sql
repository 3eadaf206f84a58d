SELECT e.entry_key, m.entry_key IS NOT NULL AS listed,
       e.resource_id <> m.resource_id AS resource_changed,
       e.source_url <> m.url AS url_changed,
       e.source_sha256 <> m.registered AS digest_changed,
       CASE WHEN NOT listed THEN 'delisted'
            WHEN digest_changed THEN 'changed'
            WHEN resource_changed OR url_changed THEN 'moved'
            WHEN registered IS NULL THEN 'unverified'
            ELSE 'same' END AS verdict
FROM entries e LEFT JOIN sourced_months m ON m.entry_key = e.entry_key
