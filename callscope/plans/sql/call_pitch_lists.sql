-- Ordered, cleaned pitch lists per call.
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
