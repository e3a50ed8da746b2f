SELECT call_id, sale_type, sold_plan_name, sold_partner_name FROM call_level
