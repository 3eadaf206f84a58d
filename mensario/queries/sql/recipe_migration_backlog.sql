SELECT e.family_key, conversion, NOT has_recipe AS stale, count(*) AS entries,
       count(*) FILTER (m.cached) AS cached,
       count(file_id) FILTER (NOT m.cached) AS to_download,
       count(*) - count(file_id) AS unavailable,
       coalesce(sum(row_count), 0)::BIGINT AS known_rows,
       coalesce(sum(parquet_bytes), 0)::BIGINT AS known_bytes
FROM entries e LEFT JOIN sourced_months m USING (entry_key)
GROUP BY ALL
