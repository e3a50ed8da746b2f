SELECT DISTINCT agent_name, avg_points_on_first_pitch, performance_quartile FROM call_level WHERE agent_name IS NOT NULL
