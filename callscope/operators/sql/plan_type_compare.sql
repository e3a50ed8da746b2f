SELECT top_recommended_plan_type, classification_bucket, count(*) AS calls,
       100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) AS first_pitch_cr, 100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS overall_cr,
       avg(gcv) AS gcv_per_call, avg(gcv_on_first_pitch) AS gcv_per_first_pitch
FROM call_level
WHERE classification_bucket IN ('Adherence', 'Slide') AND top_recommended_plan_type IS NOT NULL
GROUP BY 1, 2
