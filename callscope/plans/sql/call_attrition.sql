-- First reason that keeps each pitched call out of the happy path, counted by week.
WITH outcomes AS (
  SELECT date_trunc('week', p.call_date)::DATE AS week_start,
         CASE WHEN r.call_id IS NULL THEN 'no_ranking'
              WHEN len(r.recommended_in_order) = 0 THEN 'no_recommendation'
              WHEN len(p.pitches_in_order) = 0 THEN 'no_clean_pitch'
              WHEN NOT t.in_frontend_target THEN 'outside_target'
              WHEN q.failed_qualification THEN 'failed_qualification'
              WHEN p.has_payless_pitch THEN 'payless_pitch'
              WHEN len(list_filter(r.recommended_plan_types_in_order, lambda x: lower(trim(x)) = 'low')) > 0 THEN 'low_recommendation'
              ELSE 'happy_path' END AS outcome
  FROM @call_pitch_lists@ p
  JOIN @target_call_flags@ t ON t.call_id = p.call_id
  JOIN @failed_qualification_flags@ q ON q.call_id = p.call_id
  LEFT JOIN @call_recommendations@ r ON r.call_id = p.call_id
)
SELECT week_start, outcome, count(*) AS calls, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS pct
FROM outcomes GROUP BY 1, 2
