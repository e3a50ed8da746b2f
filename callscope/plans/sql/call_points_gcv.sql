-- Points and contract value totals per call.
WITH pts AS (
  SELECT call_id, TRY_CAST(trim(points) AS DOUBLE) AS points, CAST(NULL AS DOUBLE) AS gcv
  FROM order_points WHERE call_id IS NOT NULL
), gcv AS (
  SELECT call_id, CAST(NULL AS DOUBLE) AS points, gcv_v2 AS gcv
  FROM plan_orders WHERE call_id IS NOT NULL AND gcv_v2 IS NOT NULL
), allrows AS (
  SELECT * FROM pts WHERE points IS NOT NULL UNION ALL SELECT * FROM gcv
)
SELECT call_id, sum(points) AS points, sum(gcv) AS gcv FROM allrows GROUP BY call_id
