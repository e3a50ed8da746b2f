WITH d AS (
  SELECT CASE WHEN max(call_date) < current_date - 1 THEN max(call_date) ELSE current_date - 1 END AS as_of
  FROM call_level
), w AS (
  SELECT as_of, CAST(date_trunc('week', as_of) AS DATE) AS wtd_start,
         CAST(date_trunc('week', as_of) - INTERVAL 28 DAY AS DATE) AS b_start,
         CAST(date_trunc('week', as_of) - INTERVAL 1 DAY AS DATE) AS b_end
  FROM d
), tagged AS (
  SELECT c.*, c.call_date BETWEEN w.wtd_start AND w.as_of AS in_w,
         c.call_date BETWEEN w.b_start AND w.b_end AS in_b
  FROM call_level c, w
), buckets(bucket) AS (VALUES ('Adherence'), ('Slide')), a AS (
  SELECT b.bucket,
         100.0 * avg(CASE WHEN coalesce(t.gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE t.in_w) AS w_cr,
         100.0 * avg(CASE WHEN coalesce(t.gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE t.in_b) AS b_cr,
         avg(t.gcv) FILTER (WHERE t.in_w) AS w_gcv, avg(t.gcv) FILTER (WHERE t.in_b) AS b_gcv
  FROM buckets b LEFT JOIN tagged t ON t.classification_bucket = b.bucket
  GROUP BY b.bucket
), l AS (
  SELECT bucket, 'first_pitch_cr' AS metric, w_cr AS wtd_value, b_cr AS p4wa_value FROM a
  UNION ALL SELECT bucket, 'gcv_per_call', w_gcv, b_gcv FROM a
)
SELECT *, CASE WHEN p4wa_value <> 0 THEN (wtd_value / p4wa_value - 1) * 100 END AS pct_delta FROM l
