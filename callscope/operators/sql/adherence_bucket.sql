SELECT call_id, adhered_call, slide_call, all_plans_call, plan_adhered, slide_first, all_plans_first, all_plans_product_type_adhered, classification_bucket FROM call_level
