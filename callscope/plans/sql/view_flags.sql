-- Module view flags per call inside the window.
SELECT callId AS call_id,
       bool_or(moduleName = 'top_rec_pitch') AS has_top_rec_pitch_view,
       bool_or(moduleName = 'slide_recs_pitch') AS has_slide_recs_pitch_view,
       bool_or(moduleName = 'all_plans_pitch') AS has_all_plans_pitch_view
FROM element_views
WHERE callId IS NOT NULL
  AND CAST(event_ts AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
  AND moduleName IN ('top_rec_pitch', 'slide_recs_pitch', 'all_plans_pitch')
GROUP BY callId
