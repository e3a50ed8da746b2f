WITH n AS (
  SELECT len(pitches_in_order) AS pitch_count, count(*) AS calls,
         100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS overall_cr,
         avg(gcv) AS gcv_per_call
  FROM call_level GROUP BY 1
)
SELECT *, calls * 100.0 / sum(calls) OVER () AS share_pct FROM n
