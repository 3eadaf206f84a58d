WITH old AS (SELECT * EXCLUDE (family_key, period, file_path, has_recipe) FROM entries),
fresh AS (
    SELECT * EXCLUDE (file_path, has_recipe, listed_bytes, intact), false AS adopted
    FROM builds WHERE intact
)
SELECT fresh.*,
       CASE WHEN old.entry_key IS NULL THEN 'inserted'
            WHEN old IS NOT DISTINCT FROM fresh THEN 'unchanged'
            ELSE 'updated' END AS action
FROM fresh LEFT JOIN old ON old.entry_key = fresh.entry_key
UNION ALL
SELECT *, 'kept' FROM old ANTI JOIN fresh USING (entry_key)
