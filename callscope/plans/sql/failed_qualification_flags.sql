-- failed_qualification for every pitched call of the window.
WITH pitched AS (
  SELECT DISTINCT call_id FROM pitch_events
  WHERE call_id IS NOT NULL AND call_date BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
), failed AS (
  SELECT DISTINCT call_id FROM qualification_results
  WHERE call_id IS NOT NULL
    AND providerName IN ('Halvarden Electric', 'Dunmere Energy')
    AND upper(trim(response)) = 'FAILURE'
    AND CAST(event_ts AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
)
SELECT p.call_id, f.call_id IS NOT NULL AS failed_qualification
FROM pitched p LEFT JOIN failed f ON p.call_id = f.call_id
