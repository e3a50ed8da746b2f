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
), a AS (
  SELECT 100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre) AS fp_cr_pre,
         100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_pre) AS ov_cr_pre,
         avg(gcv_on_first_pitch) FILTER (WHERE in_pre) AS gcv_fp_pre,
         avg(gcv) FILTER (WHERE in_pre) AS gcv_call_pre,
         avg(CASE WHEN order_count > 0 THEN gcv END) FILTER (WHERE in_pre) AS rpo_pre,
         100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post) AS fp_cr_post,
         100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE in_post) AS ov_cr_post,
         avg(gcv_on_first_pitch) FILTER (WHERE in_post) AS gcv_fp_post,
         avg(gcv) FILTER (WHERE in_post) AS gcv_call_post,
         avg(CASE WHEN order_count > 0 THEN gcv END) FILTER (WHERE in_post) AS rpo_post
  FROM tagged
), l AS (
  SELECT 'fp_cr' AS metric, fp_cr_pre AS pre, fp_cr_post AS post FROM a
  UNION ALL SELECT 'ov_cr', ov_cr_pre, ov_cr_post FROM a
  UNION ALL SELECT 'gcv_fp', gcv_fp_pre, gcv_fp_post FROM a
  UNION ALL SELECT 'gcv_call', gcv_call_pre, gcv_call_post FROM a
  UNION ALL SELECT 'rpo', rpo_pre, rpo_post FROM a
), c AS (
  SELECT *, CASE WHEN pre <> 0 THEN (post - pre) / abs(pre) * 100 END AS pct_change FROM l
)
SELECT *, CASE WHEN pct_change IS NULL THEN NULL WHEN abs(pct_change) < 3 THEN 'neutral'
               WHEN pct_change > 0 THEN 'up' ELSE 'down' END AS band
FROM c
