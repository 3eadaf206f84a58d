SELECT ['year', 'family', 'total'][grouping(family) + grouping(year) + 1] AS scope,
       coalesce(family, '*') AS family_key, coalesce(year, '*') AS period_year,
       count(*) AS entries, count(*) FILTER (adopted) AS adopted_entries,
       count(*) - count(row_count) AS uncounted_entries,
       coalesce(sum(row_count), 0)::BIGINT AS known_rows,
       coalesce(sum(parquet_bytes), 0)::BIGINT AS known_bytes,
       max(parquet_bytes) AS largest_bytes
FROM (SELECT family_key AS family, left(period, 4) AS year, * EXCLUDE (family_key) FROM entries)
GROUP BY ROLLUP (family, year)
