WITH w AS (
  SELECT CAST(call_date + ((7 - isodow(call_date) + 1) % 7) * INTERVAL 1 DAY AS DATE) AS week_label,
         order_count
  FROM call_level
)
SELECT week_label, count(*) AS calls, 100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS overall_cr
FROM w WHERE week_label <= (SELECT max(call_date) FROM call_level)
GROUP BY 1
