-- Points per plan key from its latest (highest call id) sale; largest value among ties.
WITH keys AS (
  SELECT plan_id,
         regexp_replace(lower(trim(coalesce(supplier_name, '') || plan_name)),
                        '[ \t\n\x0B\f\r\-]+', '', 'g') AS plan_canonical_key
  FROM plan_master WHERE plan_id IS NOT NULL
), sold AS (
  SELECT DISTINCT call_id, product_id FROM plan_orders
  WHERE call_id IS NOT NULL AND product_id IS NOT NULL
), pts AS (
  SELECT call_id, TRY_CAST(trim(points) AS DOUBLE) AS points FROM order_points
  WHERE call_id IS NOT NULL AND TRY_CAST(trim(points) AS DOUBLE) IS NOT NULL
), matched AS (
  SELECT k.plan_canonical_key, s.call_id, p.points
  FROM sold s JOIN keys k ON s.product_id = k.plan_id JOIN pts p ON s.call_id = p.call_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plan_canonical_key
                               ORDER BY call_id DESC, points DESC) AS rn
  FROM matched
)
SELECT plan_canonical_key, points AS first_pitch_plan_points FROM ranked WHERE rn = 1
