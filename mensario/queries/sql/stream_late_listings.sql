SELECT r.resource_id, r.family_key, r.period, max(o.period) AS overtaken_by,
       date_diff('month', (r.period || '-01')::DATE, (overtaken_by || '-01')::DATE)::INTEGER
           AS months_behind
FROM claims r
JOIN claims o ON o.family_key = r.family_key AND o.period > r.period AND o.listed_at < r.listed_at
GROUP BY r.resource_id, r.family_key, r.period
