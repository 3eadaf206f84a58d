SELECT family_key, period,
       (row_number() OVER (PARTITION BY family_key ORDER BY period))::INTEGER AS month_no,
       resource_id, url, entry_key, file_path, cache_path
FROM months
