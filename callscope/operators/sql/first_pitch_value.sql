SELECT call_id, points_on_first_pitch, gcv_on_first_pitch FROM call_level
