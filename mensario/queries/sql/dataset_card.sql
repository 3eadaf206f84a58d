WITH totals AS (
    SELECT family_key, coalesce(title, family_key) AS title,
           'data/' || family_key || '/*.parquet' AS data_glob, 'train' AS split_name,
           count(entry_key) AS entries, count(*) FILTER (adopted) AS adopted_entries,
           coalesce(sum(row_count), 0)::BIGINT AS known_rows,
           coalesce(sum(parquet_bytes), 0)::BIGINT AS known_bytes
    FROM dataset_families LEFT JOIN entries USING (family_key)
    GROUP BY family_key, dataset_families.title
)
SELECT family_key, row_number() OVER (ORDER BY family_key) AS config_no, * EXCLUDE (family_key)
FROM totals
WHERE totals.entries > 0 OR (SELECT max(t.entries) FROM totals t) = 0
