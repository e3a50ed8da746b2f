-- Rows, repeated rows, call ids and dates of every raw table.
WITH known AS (SELECT DISTINCT call_id FROM call_records WHERE call_id IS NOT NULL),
sizes AS (
  SELECT 'pitch_events' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM pitch_events)) AS u FROM pitch_events
  UNION ALL SELECT 'rank_outputs' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM rank_outputs)) AS u FROM rank_outputs
  UNION ALL SELECT 'element_views' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM element_views)) AS u FROM element_views
  UNION ALL SELECT 'agent_calls' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM agent_calls)) AS u FROM agent_calls
  UNION ALL SELECT 'frontend_sessions' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM frontend_sessions)) AS u FROM frontend_sessions
  UNION ALL SELECT 'qualification_results' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM qualification_results)) AS u FROM qualification_results
  UNION ALL SELECT 'agent_call_report' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM agent_call_report)) AS u FROM agent_call_report
  UNION ALL SELECT 'order_points' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_points)) AS u FROM order_points
  UNION ALL SELECT 'plan_orders' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_orders)) AS u FROM plan_orders
  UNION ALL SELECT 'call_records' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM call_records)) AS u FROM call_records
  UNION ALL SELECT 'plan_master' AS table_name, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_master)) AS u FROM plan_master
), ids AS (
  SELECT 'pitch_events' AS table_name, call_id AS id, CAST(call_date AS DATE) AS d FROM pitch_events
  UNION ALL SELECT 'rank_outputs' AS table_name, CASE WHEN regexp_full_match(correlationId, '[0-9]+') THEN TRY_CAST(correlationId AS BIGINT) END AS id, CAST(_timeStamp AS DATE) AS d FROM rank_outputs
  UNION ALL SELECT 'element_views' AS table_name, callId AS id, CAST(event_ts AS DATE) AS d FROM element_views
  UNION ALL SELECT 'agent_calls' AS table_name, call_id AS id, CAST(call_start_ts AS DATE) AS d FROM agent_calls
  UNION ALL SELECT 'frontend_sessions' AS table_name, call_id AS id, CAST(session_start_date AS DATE) AS d FROM frontend_sessions
  UNION ALL SELECT 'qualification_results' AS table_name, call_id AS id, CAST(event_ts AS DATE) AS d FROM qualification_results
  UNION ALL SELECT 'agent_call_report' AS table_name, call_id AS id, CAST(call_date AS DATE) AS d FROM agent_call_report
  UNION ALL SELECT 'order_points' AS table_name, call_id AS id, CAST(submitted_ts AS DATE) AS d FROM order_points
  UNION ALL SELECT 'plan_orders' AS table_name, call_id AS id, CAST(order_ts AS DATE) AS d FROM plan_orders
  UNION ALL SELECT 'call_records' AS table_name, call_id AS id, CAST(call_start_ts AS DATE) AS d FROM call_records
), found AS (
  SELECT table_name, count(*) FILTER (WHERE id IS NULL) AS unusable, count(DISTINCT id) AS calls,
         count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT call_id FROM known)) AS unknown, min(d) AS lo, max(d) AS hi
  FROM ids GROUP BY 1
)
SELECT s.table_name, n AS row_count, n - u AS repeated_rows,
       CASE WHEN s.table_name <> 'plan_master' THEN coalesce(unusable, 0) END AS unusable_ids,
       CASE WHEN s.table_name <> 'plan_master' THEN coalesce(calls, 0) END AS calls,
       CASE WHEN s.table_name <> 'plan_master' THEN coalesce(unknown, 0) END AS unknown_calls, lo AS first_date, hi AS last_date
FROM sizes s LEFT JOIN found f ON f.table_name = s.table_name
