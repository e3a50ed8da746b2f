-- What agent reports, orders and points say of each selling call.
WITH r AS (SELECT call_id, min(call_date) AS call_date, max(order_count) AS n FROM agent_call_report GROUP BY 1),
o AS (SELECT call_id, count(*) AS n, count(*) > count(gcv_v2) AS no_gcv FROM plan_orders GROUP BY 1),
ids AS (
  SELECT call_id FROM r WHERE n > 0 UNION SELECT call_id FROM o
  UNION SELECT call_id FROM order_points WHERE TRY_CAST(trim(points) AS DOUBLE) IS NOT NULL
)
SELECT i.call_id, r.call_date, r.n AS reported_orders, coalesce(o.n, 0) AS written_orders, v.gcv, v.points,
       CASE WHEN r.n IS NULL OR r.n <= 0 THEN 'not_reported' WHEN o.n IS NULL THEN 'no_order' WHEN r.n <> o.n THEN 'count_differs'
            WHEN no_gcv THEN 'missing_gcv' WHEN v.points IS NULL THEN 'missing_points' END AS issue
FROM ids i LEFT JOIN r ON r.call_id = i.call_id LEFT JOIN o ON o.call_id = i.call_id
LEFT JOIN @call_points_gcv@ v ON v.call_id = i.call_id
