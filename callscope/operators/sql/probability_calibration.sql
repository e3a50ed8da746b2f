-- Predicted against actual conversion of calls that followed the recommendation.
WITH rows AS (
  SELECT top_recommended_plan_type AS plan_type,
         CASE top_recommended_plan_type WHEN 'Fixed' THEN raw_prob_fixed WHEN 'Tiered' THEN raw_prob_tiered
              WHEN 'Bundled' THEN raw_prob_bundled WHEN 'Low' THEN raw_prob_low END AS p,
         CASE WHEN order_count > 0 THEN 1.0 ELSE 0.0 END AS y
  FROM call_level WHERE adhered_call = 1
), banded AS (
  SELECT *, CASE WHEN p < 0.1::DOUBLE THEN 1 WHEN p < 0.2::DOUBLE THEN 2 WHEN p < 0.3::DOUBLE THEN 3
                 WHEN p < 0.4::DOUBLE THEN 4 WHEN p < 0.5::DOUBLE THEN 5 WHEN p < 0.6::DOUBLE THEN 6
                 WHEN p < 0.7::DOUBLE THEN 7 WHEN p < 0.8::DOUBLE THEN 8 WHEN p < 0.9::DOUBLE THEN 9
                 ELSE 10 END AS band
  FROM rows WHERE p >= 0 AND p <= 1
)
SELECT plan_type, band, count(*) AS calls, 100 * avg(p) AS predicted_pct, 100 * avg(y) AS actual_pct,
       avg((p - y) * (p - y)) AS brier
FROM banded GROUP BY 1, 2
