SELECT column_name, value, count(*) AS n FROM (
  SELECT 'center_location' AS column_name, center_location AS value FROM call_level
  UNION ALL SELECT 'top_recommended_plan_type', top_recommended_plan_type FROM call_level
  UNION ALL SELECT 'classification_bucket', classification_bucket FROM call_level
  UNION ALL SELECT 'first_pitch_type', first_pitch_type FROM call_level
  UNION ALL SELECT 'sale_type', sale_type FROM call_level
  UNION ALL SELECT 'mover_switcher', mover_switcher FROM call_level
  UNION ALL SELECT 'marketing_bucket', marketing_bucket FROM call_level
) GROUP BY 1, 2
