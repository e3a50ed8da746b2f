-- Running share of each full week's points by days since the call.
WITH pts AS (
  SELECT date_trunc('week', c.call_date)::DATE AS week_start, TRY_CAST(trim(o.points) AS DOUBLE) AS points,
         greatest(CAST(o.submitted_ts AS DATE) - c.call_date, 0) AS age
  FROM call_level c JOIN order_points o ON o.call_id = c.call_id
  WHERE TRY_CAST(trim(o.points) AS DOUBLE) IS NOT NULL
), weeks AS (
  SELECT week_start, sum(points) AS total FROM pts
  WHERE week_start + 6 <= (SELECT max(CAST(submitted_ts AS DATE)) FROM order_points) - 28 GROUP BY 1
), grid AS (SELECT week_start, total, unnest(range(29)) AS age_days FROM weeks)
SELECT g.week_start, CAST(age_days AS INTEGER) AS age_days, coalesce(sum(points), 0) AS points_so_far,
       100 * coalesce(sum(points), 0) / nullif(total, 0) AS pct_complete
FROM grid g LEFT JOIN pts p ON p.week_start = g.week_start AND p.age <= g.age_days GROUP BY 1, 2, total
