SELECT call_id, call_date, agent_name, order_count, points, pitches_in_order,
       recommended_in_order, in_frontend_target, objection_reason, happy_path
FROM call_level
