WITH v AS (
  SELECT 'Fixed' AS plan_type, raw_prob_fixed AS x FROM call_level
  UNION ALL SELECT 'Tiered', raw_prob_tiered FROM call_level
  UNION ALL SELECT 'Bundled', raw_prob_bundled FROM call_level
)
SELECT plan_type, count(x) AS n, min(x) AS min, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS p75, max(x) AS max,
       avg(x) AS mean
FROM v GROUP BY plan_type
