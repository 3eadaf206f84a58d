SELECT m.family_key, m.period, m.digest AS source_sha256,
       count(*) AS copies, count(DISTINCT o.family_key) AS families,
       min(o.entry_key) FILTER (o.family_key <> m.family_key) AS other_key,
       coalesce(e.source_sha256 = m.digest, false) AS already_published
FROM sourced_months m
JOIN sourced_months o ON o.digest = m.digest
LEFT JOIN entries e ON e.entry_key = m.entry_key
WHERE m.size_bytes > 0
GROUP BY ALL
HAVING families > 1
