WITH progress AS (
    SELECT family_key, period, cached AS in_cache,
           entry_key IN (SELECT entry_key FROM builds WHERE intact) AS is_built,
           file_path IN (SELECT file_path FROM entries JOIN repo_files USING (file_path)) AS done
    FROM sourced_months
)
SELECT family_key, count(period) AS listed,
       count(*) FILTER (in_cache) AS cached,
       count(*) FILTER (is_built) AS built,
       count(*) FILTER (done) AS published,
       coalesce(list(period ORDER BY period) FILTER (NOT done), []) AS pending_periods,
       max(period) AS latest_listed, max(period) FILTER (done) AS latest_published,
       listed > 0 AND listed = published AS complete
FROM dataset_families LEFT JOIN progress USING (family_key)
GROUP BY family_key
