SELECT DISTINCT dimension, value FROM (
  SELECT 'center_location' AS dimension, center_location AS value FROM call_level
  UNION ALL SELECT 'marketing_bucket', marketing_bucket FROM call_level
  UNION ALL SELECT 'site_serp', site_serp FROM call_level
  UNION ALL SELECT 'mover_switcher', mover_switcher FROM call_level
  UNION ALL SELECT 'performance_quartile', CAST(performance_quartile AS VARCHAR) FROM call_level
  UNION ALL SELECT 'agent_name', agent_name FROM call_level
  UNION ALL SELECT 'top_recommended_plan_type', top_recommended_plan_type FROM call_level
) WHERE value IS NOT NULL
