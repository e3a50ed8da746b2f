WITH n AS (
  SELECT CAST(date_trunc('week', call_date) AS DATE) AS period_start, marketing_bucket,
         sale_type, count(*) AS n
  FROM call_level
  WHERE order_count > 0 AND sale_type IS NOT NULL AND marketing_bucket IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, n * 100.0 / sum(n) OVER (PARTITION BY period_start, marketing_bucket) AS pct FROM n
