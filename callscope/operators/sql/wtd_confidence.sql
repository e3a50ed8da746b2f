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
), a AS (
  SELECT 100.0 * avg(raw_prob_fixed) FILTER (WHERE in_w) AS w1, 100.0 * avg(raw_prob_fixed) FILTER (WHERE in_b) AS b1,
         100.0 * avg(raw_prob_tiered) FILTER (WHERE in_w) AS w2, 100.0 * avg(raw_prob_tiered) FILTER (WHERE in_b) AS b2,
         100.0 * avg(raw_prob_bundled) FILTER (WHERE in_w) AS w3, 100.0 * avg(raw_prob_bundled) FILTER (WHERE in_b) AS b3,
         avg(expected_points_gap_1_2) FILTER (WHERE in_w) AS w4, avg(expected_points_gap_1_2) FILTER (WHERE in_b) AS b4
  FROM tagged
), l AS (
  SELECT 'avg_prob_fixed' AS measure, w1 AS wtd_value, b1 AS p4wa_value FROM a
  UNION ALL SELECT 'avg_prob_tiered', w2, b2 FROM a
  UNION ALL SELECT 'avg_prob_bundled', w3, b3 FROM a
  UNION ALL SELECT 'avg_gap_1_2', w4, b4 FROM a
)
SELECT *, CASE WHEN p4wa_value <> 0 THEN (wtd_value / p4wa_value - 1) * 100 END AS pct_delta FROM l
