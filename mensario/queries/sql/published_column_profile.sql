WITH top AS (
    SELECT family_key, period, column_name, value AS top_value, count(*) AS times
    FROM held_cells WHERE value IS NOT NULL
    GROUP BY family_key, period, column_name, value
    QUALIFY row_number() OVER (
        PARTITION BY family_key, period, column_name ORDER BY times DESC, value) = 1
)
SELECT family_key, period, column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       top_value, coalesce(times, 0) AS top_count
FROM held_cells LEFT JOIN top USING (family_key, period, column_name)
GROUP BY ALL
