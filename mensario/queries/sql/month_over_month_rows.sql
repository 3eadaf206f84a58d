WITH contents AS (
    SELECT family_key, period, count(*) AS times,
           list_sort([c FOR c IN cells IF c.name <> 'periodo_referencia' AND c.value IS NOT NULL])
               AS content
    FROM held_rows GROUP BY ALL
)
SELECT m.family_key, m.period, m.row_count, count(*) AS distinct_rows, m.previous_period,
       if(p.period IS NULL, NULL, sum(least(c.times, coalesce(b.times, 0))))::BIGINT
           AS carried_rows,
       m.row_count - carried_rows AS new_rows, p.row_count - carried_rows AS gone_rows,
       new_rows = 0 AND gone_rows = 0 AS is_copy
FROM held_months m
JOIN contents c ON c.family_key = m.family_key AND c.period = m.period
LEFT JOIN held_months p ON p.family_key = m.family_key AND p.period = m.previous_period
LEFT JOIN contents b
    ON b.family_key = m.family_key AND b.period = m.previous_period AND b.content = c.content
GROUP BY m.family_key, m.period, m.row_count, m.previous_period, p.period, p.row_count
