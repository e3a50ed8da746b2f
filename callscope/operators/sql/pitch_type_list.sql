SELECT call_id, pitch_types_in_order FROM call_level
