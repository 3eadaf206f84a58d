SELECT m.family_key, m.period, m.previous_period, m.column_count,
       p.column_count AS previous_columns,
       list_sort([n FOR n IN m.names IF NOT list_contains(p.names, n)]) AS added_columns,
       list_sort([n FOR n IN p.names IF NOT list_contains(m.names, n)]) AS removed_columns,
       [n FOR n IN m.names IF list_contains(p.names, n)]
           <> [n FOR n IN p.names IF list_contains(m.names, n)] AS reordered
FROM held_months m
JOIN held_months p ON p.family_key = m.family_key AND p.period = m.previous_period
WHERE m.names <> p.names
