-- Agent attributes per target-center call.
WITH centers AS (
  SELECT call_id, min(center_location) AS center_location FROM agent_calls
  WHERE call_id IS NOT NULL
    AND center_location IN ('Harborview', 'Kestrel Point', 'Marlow Ridge')
  GROUP BY call_id
), ranked AS (
  SELECT r.call_id, c.center_location, r.order_count, r.agent_tier, r.agent_name,
         row_number() OVER (PARTITION BY r.call_id
                            ORDER BY r.order_count DESC NULLS LAST, r.agent_name ASC NULLS LAST,
                                     r.agent_tier ASC NULLS LAST) AS rn
  FROM agent_call_report r JOIN centers c ON r.call_id = c.call_id
)
SELECT call_id, center_location, order_count, agent_tier, agent_name,
       CASE WHEN order_count > 0 THEN 1.0 ELSE 0.0 END AS order_rate
FROM ranked WHERE rn = 1
