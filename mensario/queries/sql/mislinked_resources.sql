SELECT family_key, period, url,
       count(*) OVER (PARTITION BY url) AS sharing_months,
       count(DISTINCT family_key) OVER (PARTITION BY url) AS sharing_families,
       usual_folder, folder <> usual_folder AS foreign_folder
FROM months JOIN usual_folders USING (family_key)
QUALIFY sharing_months > 1
