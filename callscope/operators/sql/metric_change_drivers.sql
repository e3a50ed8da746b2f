-- Mix and rate effects per segment between the default periods.
WITH calls AS (
  SELECT CASE WHEN call_date BETWEEN pre_start AND pre_end THEN 1 ELSE 2 END AS r, gcv,
         CASE WHEN order_count > 0 THEN 100.0::DOUBLE ELSE 0 END AS cr, marketing_bucket, site_serp, agent_tier, top_recommended_plan_type
  FROM call_level, @default_periods@
  WHERE call_date BETWEEN pre_start AND pre_end OR call_date BETWEEN post_start AND post_end
), metrics AS (
  SELECT r, 'overall_cr' AS metric, cr AS v, * EXCLUDE (r, gcv, cr) FROM calls
  UNION ALL SELECT r, 'gcv_per_call', gcv, * EXCLUDE (r, gcv, cr) FROM calls
), segments AS (
  SELECT r, metric, v, 'marketing_bucket' AS dimension, marketing_bucket AS segment FROM metrics
  UNION ALL SELECT r, metric, v, 'site_serp', site_serp FROM metrics
  UNION ALL SELECT r, metric, v, 'agent_tier', agent_tier FROM metrics
  UNION ALL SELECT r, metric, v, 'top_recommended_plan_type', top_recommended_plan_type FROM metrics
), totals AS (
  SELECT metric, count(*) FILTER (WHERE r = 1) AS n1, count(*) FILTER (WHERE r = 2) AS n2,
         avg(v) FILTER (WHERE r = 1) AS a, avg(v) FILTER (WHERE r = 2) AS b
  FROM metrics GROUP BY 1
), shares AS (
  SELECT s.metric, dimension, segment, a, b,
         100.0 * count(*) FILTER (WHERE r = 1) / n1 AS pre_pct, 100.0 * count(*) FILTER (WHERE r = 2) / n2 AS post_pct,
         coalesce(avg(v) FILTER (WHERE r = 1), avg(v) FILTER (WHERE r = 2)) AS pre_value,
         coalesce(avg(v) FILTER (WHERE r = 2), avg(v) FILTER (WHERE r = 1)) AS post_value
  FROM segments s JOIN totals t ON s.metric = t.metric WHERE n1 > 0 AND n2 > 0
  GROUP BY 1, 2, 3, 4, 5, n1, n2
)
SELECT metric, dimension, segment, pre_pct, post_pct, pre_value, post_value,
       (post_pct - pre_pct) / 100 * ((pre_value + post_value) / 2 - (a + b) / 2) AS mix_effect,
       (post_value - pre_value) * (pre_pct + post_pct) / 200 AS rate_effect, b - a AS total_change
FROM shares
