SELECT call_id, call_date, center_location, agent_name, order_count, performance_quartile,
       points, gcv, first_pitch, top_recommended_plan_type, classification_bucket, sale_type,
       happy_path
FROM call_level
