SELECT e.entry_key, e.family_key, e.period, e.column_count,
       p.period AS previous_period, p.column_count AS previous_columns,
       CASE WHEN e.column_count IS NULL THEN 'unknown'
            WHEN p.column_count IS NULL THEN 'first'
            WHEN e.column_count = p.column_count THEN 'same'
            WHEN e.column_count <= p.column_count / 2 THEN 'drop'
            ELSE 'changed' END AS change
FROM entries e
ASOF LEFT JOIN (SELECT * FROM entries WHERE column_count IS NOT NULL) p
    ON p.family_key = e.family_key AND e.period > p.period
