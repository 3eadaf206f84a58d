SELECT file_path, (row_number() OVER (ORDER BY file_path))::INTEGER AS orphan_no,
       family_key, period,
       count(*) OVER () AS total_orphans, greatest(total_orphans - 10, 0) AS not_shown
FROM orphans
QUALIFY orphan_no <= 10
