-- One target-center value per call (smallest center name when a call has several).
SELECT call_id, min(center_location) AS center_location
FROM agent_calls
WHERE call_id IS NOT NULL
  AND center_location IN ('Harborview', 'Kestrel Point', 'Marlow Ridge')
GROUP BY call_id
