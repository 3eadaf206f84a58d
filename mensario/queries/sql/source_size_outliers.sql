SELECT family_key, period, packed, size_bytes,
       median(size_bytes) OVER (
           PARTITION BY family_key, packed ORDER BY period
           ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING EXCLUDE CURRENT ROW
       ) AS neighbour_median,
       CASE WHEN neighbour_median IS NULL THEN 'alone'
            WHEN size_bytes = neighbour_median THEN 'usual'
            WHEN size_bytes >= 2 * neighbour_median THEN 'large'
            WHEN size_bytes <= neighbour_median / 2 THEN 'small'
            ELSE 'usual' END AS verdict
FROM sourced_months
WHERE file_id IS NOT NULL
