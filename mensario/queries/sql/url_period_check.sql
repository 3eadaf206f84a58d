WITH stamps AS (
    SELECT family_key, period, split_part(split_part(url, '?', 1), '/', -1) AS file_name,
           [run FOR run IN regexp_extract_all(file_name, '[0-9]+') IF length(run) = 6][1] AS s
    FROM months
)
SELECT family_key, period, file_name,
       CASE WHEN s[1:2] = '20' AND s[5:6] BETWEEN '01' AND '12' THEN s[1:4] || '-' || s[5:6]
            WHEN s[3:4] = '20' AND s[1:2] BETWEEN '01' AND '12' THEN s[3:6] || '-' || s[1:2]
       END AS url_period,
       CASE WHEN url_period IS NULL THEN 'no_stamp'
            WHEN url_period = period THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM stamps
