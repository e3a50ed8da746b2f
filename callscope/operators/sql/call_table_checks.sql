WITH per_call AS (
  SELECT call_id, count(*) AS n,
         sum(CASE WHEN coalesce(classification_bucket IN ('Adherence', 'Slide', 'All Plans', 'Unclassified'), false) THEN 0 ELSE 1 END) AS bucket_value,
         sum(CASE WHEN coalesce(adhered_call + slide_call + all_plans_call > 1, true) THEN 1 ELSE 0 END) AS flag_sum,
         sum(CASE WHEN (first_pitch_type IS NOT NULL AND first_pitch_type NOT IN ('Diamond', 'Gold', 'Silver', 'Bronze'))
                    OR (sale_type IS NOT NULL AND sale_type NOT IN ('Diamond', 'Gold', 'Silver', 'Bronze')) THEN 1 ELSE 0 END) AS tier_value,
         sum(CASE WHEN sale_type IS NOT NULL AND (order_count IS NULL OR order_count = 0) THEN 1 ELSE 0 END) AS sale_without_order,
         sum(CASE WHEN len(pitches_in_order) <> len(pitches_canonical_in_order)
                    OR len(pitches_in_order) <> len(pitches_plan_category_in_order) THEN 1 ELSE 0 END) AS list_lengths,
         sum(CASE WHEN len(pitches_in_order) = 0 OR len(recommended_in_order) = 0 THEN 1 ELSE 0 END) AS empty_lists,
         sum(CASE WHEN coalesce(call_date BETWEEN DATE '2026-02-16' AND DATE '2026-06-28', false) THEN 0 ELSE 1 END) AS date_window
  FROM call_level GROUP BY call_id
), t AS (
  SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS duplicate_call_id,
         coalesce(sum(bucket_value), 0) AS bucket_value, coalesce(sum(flag_sum), 0) AS flag_sum,
         coalesce(sum(tier_value), 0) AS tier_value, coalesce(sum(sale_without_order), 0) AS sale_without_order,
         coalesce(sum(list_lengths), 0) AS list_lengths, coalesce(sum(empty_lists), 0) AS empty_lists,
         coalesce(sum(date_window), 0) AS date_window
  FROM per_call
)
SELECT 'duplicate_call_id' AS "check", duplicate_call_id AS violations FROM t
UNION ALL SELECT 'bucket_value', bucket_value FROM t
UNION ALL SELECT 'flag_sum', flag_sum FROM t
UNION ALL SELECT 'tier_value', tier_value FROM t
UNION ALL SELECT 'sale_without_order', sale_without_order FROM t
UNION ALL SELECT 'list_lengths', list_lengths FROM t
UNION ALL SELECT 'empty_lists', empty_lists FROM t
UNION ALL SELECT 'date_window', date_window FROM t
