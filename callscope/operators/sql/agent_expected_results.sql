-- Agents against all agents' results on the same kinds of calls.
WITH calls AS (
  SELECT agent_name, gcv, CASE WHEN order_count > 0 THEN 100.0 ELSE 0.0 END AS cr, site_serp, marketing_bucket, mover_switcher
  FROM call_level WHERE agent_name IS NOT NULL
), compared AS (
  SELECT *, avg(cr) OVER kind AS kind_cr, avg(gcv) OVER kind AS kind_gcv FROM calls
  WINDOW kind AS (PARTITION BY site_serp, marketing_bucket, mover_switcher)
)
SELECT agent_name, count(*) AS calls, avg(cr) AS overall_cr, avg(kind_cr) AS expected_cr, avg(cr) - avg(kind_cr) AS cr_difference,
       avg(gcv) AS gcv_per_call, avg(kind_gcv) AS expected_gcv_per_call, avg(gcv) - avg(kind_gcv) AS gcv_difference
FROM compared GROUP BY 1
