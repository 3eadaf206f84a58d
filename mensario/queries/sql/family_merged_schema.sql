SELECT family_key, column_name,
       (row_number() OVER (
           PARTITION BY family_key ORDER BY min(period), arg_min(position, period)
       ))::INTEGER AS column_no,
       min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT period) AS months_present,
       count(DISTINCT period) = held AS in_all_months,
       count(value) AS filled_values
FROM held_cells
JOIN (SELECT family_key, count(*) AS held FROM held_months GROUP BY ALL) USING (family_key)
GROUP BY family_key, column_name, held
