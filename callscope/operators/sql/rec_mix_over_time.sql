WITH n AS (
  SELECT call_date AS period_start, top_recommended_plan_type, count(*) AS n
  FROM call_level WHERE top_recommended_plan_type IS NOT NULL GROUP BY 1, 2
)
SELECT *, n * 100.0 / sum(n) OVER (PARTITION BY period_start) AS pct FROM n
