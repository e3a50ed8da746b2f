WITH span AS (SELECT min(call_date) AS lo, max(call_date) AS hi FROM call_level),
s AS (SELECT lo, hi, CAST(hi - CAST(isodow(hi) % 7 AS INTEGER) AS DATE) AS sun FROM span),
p1 AS (
  SELECT lo, hi,
         CASE WHEN greatest(sun - 6, lo) > sun THEN hi ELSE greatest(sun - 6, lo) END AS ps,
         CASE WHEN greatest(sun - 6, lo) > sun THEN hi ELSE sun END AS pe
  FROM s
), p2 AS (
  SELECT *, greatest(ps - 28, lo) AS qs, ps - 1 AS qe, CAST(greatest(1, ((hi - lo) + 1) // 2) AS INTEGER) AS k
  FROM p1
), periods AS (
  SELECT CASE WHEN lo = hi THEN lo WHEN qs <= qe THEN qs ELSE lo END AS pre_start,
         CASE WHEN lo = hi THEN lo WHEN qs <= qe THEN qe WHEN lo + k > hi THEN lo
              ELSE lo + k - 1 END AS pre_end,
         CASE WHEN lo = hi THEN lo WHEN qs <= qe THEN ps WHEN lo + k > hi THEN hi
              ELSE lo + k END AS post_start,
         CASE WHEN lo = hi THEN hi WHEN qs <= qe THEN pe ELSE hi END AS post_end
  FROM p2
), tagged AS (
  SELECT c.*, c.call_date BETWEEN p.pre_start AND p.pre_end AS in_pre,
         c.call_date BETWEEN p.post_start AND p.post_end AS in_post
  FROM call_level c, periods p
), g AS (SELECT * FROM tagged WHERE (in_pre OR in_post) AND top_recommended_plan_type IS NOT NULL),
ok AS (
  SELECT top_recommended_plan_type AS rec_type FROM g GROUP BY 1
  HAVING count(*) FILTER (WHERE in_pre) > 0 AND count(*) FILTER (WHERE in_post) > 0
), l AS (
  SELECT top_recommended_plan_type AS rec_type, 'Adhered' AS behavior, 'mix' AS metric,
         100.0 * avg(CASE WHEN coalesce(adhered_call = 1, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre) AS pre,
         100.0 * avg(CASE WHEN coalesce(adhered_call = 1, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post) AS post
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'Adhered', 'fp_cr',
         100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre AND adhered_call = 1),
         100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post AND adhered_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'Adhered', 'ov_cr',
         100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre AND adhered_call = 1),
         100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post AND adhered_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'Adhered', 'gcv_fp', avg(gcv_on_first_pitch) FILTER (WHERE in_pre AND adhered_call = 1),
         avg(gcv_on_first_pitch) FILTER (WHERE in_post AND adhered_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'Adhered', 'gcv_call', avg(gcv) FILTER (WHERE in_pre AND adhered_call = 1),
         avg(gcv) FILTER (WHERE in_post AND adhered_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'Slide' AS behavior, 'mix' AS metric,
         100.0 * avg(CASE WHEN coalesce(slide_call = 1, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre) AS pre,
         100.0 * avg(CASE WHEN coalesce(slide_call = 1, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post) AS post
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'Slide', 'fp_cr',
         100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre AND slide_call = 1),
         100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post AND slide_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'Slide', 'ov_cr',
         100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre AND slide_call = 1),
         100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post AND slide_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'Slide', 'gcv_fp', avg(gcv_on_first_pitch) FILTER (WHERE in_pre AND slide_call = 1),
         avg(gcv_on_first_pitch) FILTER (WHERE in_post AND slide_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'Slide', 'gcv_call', avg(gcv) FILTER (WHERE in_pre AND slide_call = 1),
         avg(gcv) FILTER (WHERE in_post AND slide_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'All Plans' AS behavior, 'mix' AS metric,
         100.0 * avg(CASE WHEN coalesce(all_plans_call = 1, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre) AS pre,
         100.0 * avg(CASE WHEN coalesce(all_plans_call = 1, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post) AS post
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'All Plans', 'fp_cr',
         100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre AND all_plans_call = 1),
         100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post AND all_plans_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'All Plans', 'ov_cr',
         100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre AND all_plans_call = 1),
         100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post AND all_plans_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'All Plans', 'gcv_fp', avg(gcv_on_first_pitch) FILTER (WHERE in_pre AND all_plans_call = 1),
         avg(gcv_on_first_pitch) FILTER (WHERE in_post AND all_plans_call = 1)
  FROM g GROUP BY 1
  UNION ALL
  SELECT top_recommended_plan_type AS rec_type, 'All Plans', 'gcv_call', avg(gcv) FILTER (WHERE in_pre AND all_plans_call = 1),
         avg(gcv) FILTER (WHERE in_post AND all_plans_call = 1)
  FROM g GROUP BY 1
)
SELECT l.*, CASE WHEN pre <> 0 THEN (post - pre) / abs(pre) * 100 END AS pct_change
FROM l JOIN ok USING (rec_type)
