WITH f AS (
  SELECT call_id, sale_type, coalesce(order_count > 0, false) AS sold,
         CASE WHEN coalesce(order_count > 0, false) AND sale_type = 'Diamond'
                   AND coalesce(has_top_rec_pitch_view, false) THEN 1.0 ELSE 0.0 END AS a,
         CASE WHEN coalesce(order_count > 0, false) AND sale_type = 'Gold'
                   AND coalesce(has_slide_recs_pitch_view, false) THEN 1.0 ELSE 0.0 END AS s,
         coalesce(has_all_plans_pitch_view, false) AS v
  FROM call_level
)
SELECT call_id, a AS sale_adhered_call, s AS sale_slide_call,
       CASE WHEN v AND a = 0 AND s = 0 THEN 1.0 ELSE 0.0 END AS sale_all_plans_call,
       CASE WHEN a = 1 THEN 'Adherence' WHEN s = 1 THEN 'Slide'
            WHEN v AND a = 0 AND s = 0 THEN 'All Plans' ELSE 'Unclassified' END AS sale_classification_bucket,
       CASE WHEN sold AND sale_type IN ('Diamond', 'Gold', 'Silver', 'Bronze') THEN sale_type END AS agent_tier_display
FROM f
