SELECT resource_id, family_key, period, package_slug, url,
       count(*) OVER (PARTITION BY family_key, period) AS claims,
       (row_number() OVER ranking)::INTEGER AS claim_rank,
       row_number() OVER ranking = 1 AS chosen
FROM claims
WINDOW ranking AS (PARTITION BY family_key, period ORDER BY listed_at DESC, resource_id DESC)
QUALIFY count(*) OVER (PARTITION BY family_key, period) > 1
