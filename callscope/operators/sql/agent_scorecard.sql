SELECT agent_name, count(*) AS calls,
       100.0 * avg(CASE WHEN coalesce(first_pitch_type = 'Diamond', false) THEN 1.0 ELSE 0.0 END) AS diamond_pct,
       100.0 * avg(CASE WHEN coalesce(first_pitch_type = 'Gold', false) THEN 1.0 ELSE 0.0 END) AS gold_pct,
       100.0 * avg(CASE WHEN coalesce(first_pitch_type = 'Silver', false) THEN 1.0 ELSE 0.0 END) AS silver_pct,
       100.0 * avg(CASE WHEN coalesce(first_pitch_type = 'Bronze', false) THEN 1.0 ELSE 0.0 END) AS bronze_pct,
       100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) AS first_pitch_cr, 100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS overall_cr, avg(gcv) AS gcv_per_call,
       avg(gcv_on_first_pitch) AS gcv_per_first_pitch, avg(points) AS points_per_call
FROM call_level WHERE agent_name IS NOT NULL GROUP BY 1
