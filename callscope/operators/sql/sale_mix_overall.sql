WITH n AS (
  SELECT sale_type, count(*) AS n FROM call_level
  WHERE order_count > 0 AND sale_type IS NOT NULL GROUP BY 1
)
SELECT sale_type, n, n * 100.0 / sum(n) OVER () AS pct FROM n
