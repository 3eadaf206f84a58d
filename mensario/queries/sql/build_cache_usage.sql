SELECT if(grouping(name) = 1, 'total', 'family') AS scope, coalesce(name, '*') AS folder,
       count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       total_bytes >= 5368709120 AS warn
FROM (
    SELECT if(file_path LIKE 'data/%/%', split_part(file_path, '/', 2), '') AS name, size_bytes
    FROM build_files WHERE file_path LIKE 'data/%.parquet'
)
GROUP BY ROLLUP (name)
