-- Latest points of each plan key against the median of its sales in the four weeks before.
WITH dates AS (
  SELECT date_trunc('week', least(current_date - 1, max(CAST(order_ts AS DATE))))::DATE AS monday FROM plan_orders
), keys AS (SELECT plan_id, plan_canonical_key FROM @plan_canonical_keys@),
best AS (
  SELECT call_id, max(TRY_CAST(trim(points) AS DOUBLE)) AS points FROM order_points GROUP BY 1 HAVING points IS NOT NULL
), sales AS (
  SELECT DISTINCT k.plan_canonical_key, o.call_id, b.points
  FROM plan_orders o JOIN keys k ON o.product_id = k.plan_id JOIN best b ON b.call_id = o.call_id, dates
  WHERE CAST(o.order_ts AS DATE) BETWEEN monday - 28 AND monday - 1
), prior AS (SELECT plan_canonical_key, count(*) AS n, median(points) AS m FROM sales GROUP BY 1)
SELECT l.plan_canonical_key, l.first_pitch_plan_points AS latest_points, coalesce(n, 0) AS prior_sales, m AS prior_median,
       100 * (l.first_pitch_plan_points / nullif(m, 0) - 1) AS drift_pct
FROM @plan_points_lookup@ l LEFT JOIN prior p ON p.plan_canonical_key = l.plan_canonical_key
