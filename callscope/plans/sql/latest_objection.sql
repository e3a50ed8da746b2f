-- Objection reason of the latest in-window session of each target-center call.
WITH centers AS (
  SELECT DISTINCT call_id FROM agent_calls
  WHERE call_id IS NOT NULL
    AND center_location IN ('Harborview', 'Kestrel Point', 'Marlow Ridge')
), ranked AS (
  SELECT s.call_id, s.objection_reason,
         row_number() OVER (PARTITION BY s.call_id
                            ORDER BY s.session_start_date DESC,
                                     s.objection_reason DESC NULLS LAST) AS rn
  FROM frontend_sessions s JOIN centers c ON s.call_id = c.call_id
  WHERE s.session_start_date IS NOT NULL
    AND CAST(s.session_start_date AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
)
SELECT call_id, objection_reason FROM ranked WHERE rn = 1
