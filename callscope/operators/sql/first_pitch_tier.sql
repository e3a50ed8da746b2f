SELECT call_id, pitched_top_rec_first, pitched_slide_rec_first, pitched_all_plans_first, first_pitch_type, product_type_adhered FROM call_level
