WITH base AS (SELECT call_date AS period_start, recommended_in_order[1] AS product FROM call_level),
top AS (
  SELECT product FROM base WHERE product IS NOT NULL GROUP BY product
  ORDER BY count(*) DESC, product LIMIT 10
), counts AS (
  SELECT period_start, product, count(*) AS n FROM base GROUP BY 1, 2
), totals AS (SELECT period_start, count(*) AS total FROM base GROUP BY 1)
SELECT c.period_start, c.product, c.n, t.total, c.n * 100.0 / t.total AS pct
FROM counts c JOIN totals t USING (period_start)
WHERE c.product IN (SELECT product FROM top) AND c.n > 0
