WITH weekly AS (
  SELECT agent_name, CAST(date_trunc('week', call_date) AS DATE) AS week_start,
         count(*) AS calls, sum(adhered_call) AS adhered
  FROM call_level WHERE agent_name IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT *,
         coalesce(sum(calls) OVER (PARTITION BY agent_name ORDER BY week_start
                                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING
                                             AND INTERVAL 1 DAY PRECEDING), 0) AS baseline_calls,
         sum(adhered) OVER (PARTITION BY agent_name ORDER BY week_start
                            RANGE BETWEEN INTERVAL 28 DAYS PRECEDING
                                      AND INTERVAL 1 DAY PRECEDING) AS base_adhered
  FROM weekly
)
SELECT agent_name, week_start, calls, adhered * 100.0 / calls AS adherence_pct, baseline_calls,
       CASE WHEN baseline_calls > 0 THEN base_adhered * 100.0 / baseline_calls END AS baseline_adherence_pct,
       adhered * 100.0 / calls
         - CASE WHEN baseline_calls > 0 THEN base_adhered * 100.0 / baseline_calls END AS delta_pp
FROM w
