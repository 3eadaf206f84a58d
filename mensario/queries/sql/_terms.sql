WITH claims AS (
    SELECT DISTINCT * FROM catalog_resources
    WHERE period IS NOT NULL AND family_key IN (SELECT family_key FROM dataset_families)
),
cache_names AS (
    SELECT DISTINCT resource_id,
           family_key || '/' || resource_id || '__' || resource_name
               || regexp_extract(split_part(url, '?', 1), '\.[^./]*$') AS cache_name
    FROM catalog_resources
),
months AS (
    SELECT *,
           family_key || '/' || period AS entry_key,
           'data/' || family_key || '/' || period || '.parquet' AS file_path,
           'files/' || cache_name AS cache_path,
           regexp_replace(split_part(url, '?', 1), '[^/]*$', '') AS folder
    FROM claims JOIN cache_names USING (resource_id)
    QUALIFY row_number() OVER (
        PARTITION BY family_key, period ORDER BY listed_at DESC, resource_id DESC) = 1
),
usual_folders AS (
    SELECT family_key, folder AS usual_folder FROM months GROUP BY family_key, folder
    QUALIFY row_number() OVER (PARTITION BY family_key ORDER BY count(*) DESC, folder) = 1
),
files AS (
    SELECT file_id, file_uri, line_count,
           length(content) // 2 AS size_bytes,
           starts_with(content, '504B0304') AS packed,
           'sha256:' || sha256(unhex(content)) AS digest
    FROM (
        SELECT file_id, file_uri, count(line_no) AS line_count,
               coalesce(string_agg(hex(raw_bytes), '' ORDER BY line_no), '') AS content
        FROM source_files LEFT JOIN source_lines USING (file_id)
        GROUP BY ALL
    )
),
sourced_months AS (
    SELECT m.*, cache.file_id IS NOT NULL AS cached, f.file_id, f.size_bytes, f.packed, f.digest,
           nullif(r.source_sha256, '') AS registered
    FROM months m
    LEFT JOIN source_files cache ON cache.file_uri = m.cache_path
    LEFT JOIN source_files download ON download.file_uri = m.url
    LEFT JOIN files f ON f.file_id = coalesce(cache.file_id, download.file_id)
    LEFT JOIN digest_registry r ON r.registry_key = m.cache_name
),
entries AS (
    SELECT entry_key,
           split_part(entry_key, '/', 1) AS family_key,
           regexp_replace(entry_key, '^[^/]*/?', '') AS period,
           'data/' || entry_key || '.parquet' AS file_path,
           coalesce(source_sha256, '') AS source_sha256,
           coalesce(source_url, '') AS source_url,
           coalesce(resource_id, '') AS resource_id,
           row_count, column_count, parquet_bytes,
           coalesce(conversion, '') AS conversion,
           conversion IS NOT DISTINCT FROM 'v1|dtype=str|compression=zstd|period=str' AS has_recipe,
           coalesce(adopted, false) AS adopted
    FROM manifest_entries
),
builds AS (
    SELECT entry_key,
           'data/' || entry_key || '.parquet' AS file_path,
           source_sha256,
           coalesce(source_url, '') AS source_url,
           coalesce(resource_id, '') AS resource_id,
           coalesce(row_count, 0) AS row_count,
           coalesce(column_count, 0) AS column_count,
           coalesce(parquet_bytes, 0) AS parquet_bytes,
           conversion,
           conversion IS NOT DISTINCT FROM 'v1|dtype=str|compression=zstd|period=str' AS has_recipe,
           f.size_bytes AS listed_bytes,
           has_recipe AND f.size_bytes IS NOT DISTINCT FROM coalesce(parquet_bytes, 0) AS intact
    FROM build_records LEFT JOIN build_files f ON f.file_path = 'data/' || entry_key || '.parquet'
    WHERE source_sha256 IS NOT NULL
),
data_paths AS (
    SELECT file_path, segments[2] AS family_key, left(segments[3], -8) AS period
    FROM (
        SELECT file_path, string_split(file_path, '/') AS segments
        FROM (SELECT file_path FROM repo_files
              UNION SELECT file_path FROM entries
              UNION SELECT file_path FROM published_rows)
    )
    WHERE len(segments) = 3 AND segments[1] = 'data' AND ends_with(segments[3], '.parquet')
      AND segments[2] IN (SELECT family_key FROM dataset_families)
),
orphans AS (
    SELECT * FROM repo_files JOIN data_paths USING (file_path) ANTI JOIN entries USING (file_path)
),
held_rows AS (
    SELECT *, [c.name FOR c IN cells] AS names, map_from_entries(cells) AS by_name
    FROM published_rows JOIN data_paths USING (file_path)
),
held_months AS (
    SELECT file_path, family_key, period, names, count(*) AS row_count,
           len(names)::INTEGER AS column_count,
           lag(period) OVER (PARTITION BY family_key ORDER BY period) AS previous_period
    FROM held_rows GROUP BY file_path, family_key, period, names
),
held_cells AS (
    SELECT family_key, period, position, cell.name AS column_name, cell.value
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position FROM held_rows)
)
