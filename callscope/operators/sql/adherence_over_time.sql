SELECT call_date AS period_start, count(*) AS calls, 100.0 * avg(adhered_call) AS adherence_pct,
       100.0 * avg(slide_call) AS slide_pct, 100.0 * avg(all_plans_call) AS all_plans_pct
FROM call_level GROUP BY 1
