WITH spans AS (
    SELECT f.family_key, min(period) AS first_period, max(period) AS last_period,
           count(DISTINCT period) AS months, count(DISTINCT package_slug) AS packages
    FROM dataset_families f
    LEFT JOIN claims c ON c.family_key = f.family_key
    GROUP BY ALL
),
calendar AS (
    SELECT family_key, strftime(unnest(generate_series(
               (first_period || '-01')::DATE, (last_period || '-01')::DATE, INTERVAL 1 MONTH
           )), '%Y-%m') AS period
    FROM spans
),
missing AS (
    SELECT *, (SELECT max(period) FROM claims c
               WHERE c.family_key = calendar.family_key AND c.period < calendar.period) AS since
    FROM calendar ANTI JOIN claims USING (family_key, period)
),
gaps AS (
    SELECT family_key, list(period ORDER BY period) AS periods, max(gap) AS longest
    FROM (SELECT *, count(*) OVER (PARTITION BY family_key, since) AS gap FROM missing)
    GROUP BY ALL
)
SELECT spans.*, coalesce(periods, []) AS missing_periods,
       coalesce(longest, 0)::INTEGER AS longest_gap
FROM spans LEFT JOIN gaps USING (family_key)
