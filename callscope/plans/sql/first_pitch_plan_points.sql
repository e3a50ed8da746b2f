-- Points of each call's first clean pitched plan, by exact canonical key.
WITH lists AS (
WITH rows AS (
  SELECT *,
         canonical_key IS NULL OR lower(trim(canonical_key)) = 'unknown' AS is_unknown
  FROM pitch_events
  WHERE call_id IS NOT NULL AND product_pitched IS NOT NULL
    AND call_date BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
), lists AS (
  SELECT call_id,
         min(call_date) AS call_date,
         bool_or(coalesce(contains(canonical_key, 'payless'), false)) AS has_payless_pitch,
         coalesce(list(product_pitched ORDER BY pitch_index NULLS FIRST, product_pitched NULLS FIRST,
                       canonical_key NULLS FIRST, plan_category NULLS FIRST)
                  FILTER (WHERE NOT is_unknown), []) AS p,
         coalesce(list(canonical_key ORDER BY pitch_index NULLS FIRST, product_pitched NULLS FIRST,
                       canonical_key NULLS FIRST, plan_category NULLS FIRST)
                  FILTER (WHERE NOT is_unknown), []) AS k,
         coalesce(list(plan_category ORDER BY pitch_index NULLS FIRST, product_pitched NULLS FIRST,
                       canonical_key NULLS FIRST, plan_category NULLS FIRST)
                  FILTER (WHERE NOT is_unknown), []) AS c
  FROM rows GROUP BY call_id
)
SELECT call_id, call_date,
       p AS pitches_in_order, k AS pitches_canonical_in_order, c AS pitches_plan_category_in_order,
       p[1] AS first_pitch, k[1] AS first_pitch_canonical, c[1] AS first_pitch_plan_category,
       has_payless_pitch
FROM lists
), lookup AS (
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
)
SELECT l.call_id, k.first_pitch_plan_points
FROM lists l LEFT JOIN lookup k ON l.first_pitch_canonical = k.plan_canonical_key
WHERE l.first_pitch_canonical IS NOT NULL
