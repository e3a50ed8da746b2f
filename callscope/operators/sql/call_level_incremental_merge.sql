SELECT call_id, call_date, agent_name, avg_points_on_first_pitch, performance_quartile, points,
       points_on_first_pitch, happy_path
FROM call_level
