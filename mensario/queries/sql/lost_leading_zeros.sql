WITH digits AS (
    SELECT *, length(value) AS width, regexp_full_match(value, '0[0-9]+') AS padded
    FROM held_cells WHERE regexp_full_match(value, '[0-9]+')
),
codes AS (
    SELECT family_key, column_name, width::INTEGER AS code_width
    FROM digits WHERE padded
    GROUP BY family_key, column_name, width
    QUALIFY row_number() OVER (
        PARTITION BY family_key, column_name ORDER BY count(*) DESC, width DESC) = 1
)
SELECT family_key, period, column_name, code_width,
       count(*) AS digit_values, count(*) FILTER (width < code_width) AS short_values
FROM digits JOIN codes USING (family_key, column_name)
GROUP BY ALL
HAVING short_values > 0 AND NOT bool_or(padded)
