SELECT call_id, has_low_rec, has_payless_pitch, happy_path FROM call_level
