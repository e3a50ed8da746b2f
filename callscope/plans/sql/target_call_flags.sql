-- in_frontend_target for every pitched call of the window.
WITH pitched AS (
  SELECT DISTINCT call_id FROM pitch_events
  WHERE call_id IS NOT NULL AND call_date BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
), centers AS (
  SELECT DISTINCT call_id FROM agent_calls
  WHERE call_id IS NOT NULL
    AND center_location IN ('Harborview', 'Kestrel Point', 'Marlow Ridge')
), flagged AS (
  SELECT DISTINCT s.call_id FROM frontend_sessions s JOIN centers c ON s.call_id = c.call_id
  WHERE s.session_start_date IS NOT NULL
    AND CAST(s.session_start_date AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
)
SELECT p.call_id, f.call_id IS NOT NULL AS in_frontend_target
FROM pitched p LEFT JOIN flagged f ON p.call_id = f.call_id
