WITH base AS (
  SELECT call_date AS period_start,
         substr(CASE WHEN trim(sold_partner_name) IS NULL OR lower(trim(sold_partner_name)) IN ('', 'none', 'nan', 'null')
                     THEN '(Unknown)' ELSE trim(sold_partner_name) END, 1, 100) AS label
  FROM call_level WHERE order_count > 0
), top AS (
  SELECT label FROM base GROUP BY label ORDER BY count(*) DESC, label LIMIT 5
), grouped AS (
  SELECT period_start, CASE WHEN label IN (SELECT label FROM top) THEN label ELSE 'Other' END AS "group"
  FROM base
), n AS (SELECT period_start, "group", count(*) AS n FROM grouped GROUP BY 1, 2)
SELECT *, n * 100.0 / sum(n) OVER (PARTITION BY period_start) AS pct FROM n
