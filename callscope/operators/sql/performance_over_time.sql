SELECT call_date AS period_start, count(*) AS calls, 100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS overall_cr, 100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) AS first_pitch_cr, avg(gcv) AS gcv_per_call, avg(gcv_on_first_pitch) AS gcv_per_first_pitch, avg(CASE WHEN order_count > 0 THEN gcv END) AS rpo, avg(points) AS points_per_call, 100.0 * avg(adhered_call) AS adherence_rate FROM call_level GROUP BY 1
