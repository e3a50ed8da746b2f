SELECT center_location, CAST(date_trunc('week', call_date) AS DATE) AS week_start, count(*) AS calls,
       100.0 * avg(adhered_call) AS adherence_pct, 100.0 * avg(slide_call) AS slide_pct,
       100.0 * avg(all_plans_call) AS all_plans_pct, 100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS overall_cr
FROM call_level WHERE center_location IS NOT NULL GROUP BY 1, 2
