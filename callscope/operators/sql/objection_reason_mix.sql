WITH r AS (
  SELECT CAST(date_trunc('week', call_date) AS DATE) AS period_start,
         CASE WHEN objection_reason IS NULL OR trim(objection_reason) = ''
              THEN '(none)' ELSE lower(trim(objection_reason)) END AS reason
  FROM call_level
  WHERE NOT coalesce(order_count > 0, false) AND coalesce(in_frontend_target, false)
), n AS (SELECT period_start, reason, count(*) AS n FROM r GROUP BY 1, 2)
SELECT *, n * 100.0 / sum(n) OVER (PARTITION BY period_start) AS pct FROM n
