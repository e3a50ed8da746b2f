WITH span AS (SELECT min(call_date) AS lo, max(call_date) AS hi FROM call_level)
SELECT call_id, call_date, center_location, agent_name, performance_quartile, marketing_bucket,
       site_serp, mover_switcher, top_recommended_plan_type, happy_path
FROM call_level, span
WHERE happy_path = 1 AND center_location IN ('Harborview', 'Kestrel Point')
  AND call_date BETWEEN greatest(hi - 6, lo) AND hi
