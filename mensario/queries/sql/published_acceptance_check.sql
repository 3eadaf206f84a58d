WITH bad AS (
    SELECT file_path, count(*) AS bad_rows,
           bool_or(regexp_full_match(by_name['periodo_referencia'], '[0-9]+')) AS ordinal
    FROM held_rows
    WHERE by_name['periodo_referencia'] IS DISTINCT FROM period
    GROUP BY ALL
)
SELECT m.family_key, m.period, m.row_count, m.column_count,
       coalesce(bad_rows, 0) AS bad_period_rows,
       CASE WHEN NOT list_contains(names, 'periodo_referencia') THEN 'missing'
            WHEN bad_rows IS NULL THEN 'ok'
            WHEN ordinal THEN 'ordinal'
            ELSE 'wrong' END AS period_check,
       CASE WHEN entry_key IS NULL THEN 'no_entry'
            WHEN e.row_count IS NULL THEN 'unknown'
            ELSE if(e.row_count = m.row_count, 'ok', 'differs') END AS rows_check,
       CASE WHEN entry_key IS NULL THEN 'no_entry'
            WHEN e.column_count IS NULL THEN 'unknown'
            ELSE if(e.column_count = m.column_count, 'ok', 'differs') END AS columns_check,
       period_check = 'ok'
           AND list_has_all(['ok', 'unknown'], [rows_check, columns_check]) AS accepted
FROM held_months m LEFT JOIN bad USING (file_path) LEFT JOIN entries e USING (file_path)
