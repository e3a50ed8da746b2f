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
), tot AS (
  SELECT count(*) FILTER (WHERE in_w) AS t_w, count(*) FILTER (WHERE in_b) AS t_b FROM tagged
), n AS (
  SELECT top_recommended_plan_type, count(*) FILTER (WHERE in_w) AS n_w,
         count(*) FILTER (WHERE in_b) AS n_b
  FROM tagged WHERE top_recommended_plan_type IS NOT NULL GROUP BY 1
), s AS (
  SELECT top_recommended_plan_type,
         CASE WHEN t_w > 0 THEN n_w * 100.0 / t_w END AS wtd_share,
         CASE WHEN t_b > 0 THEN n_b * 100.0 / t_b END AS p4wa_share
  FROM n, tot
)
SELECT *, CASE WHEN p4wa_share <> 0 THEN (wtd_share / p4wa_share - 1) * 100 END AS pct_delta FROM s
