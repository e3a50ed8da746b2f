WITH weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', call_date) AS DATE) AS w FROM call_level
), ranked AS (SELECT w, row_number() OVER (ORDER BY w DESC) AS k FROM weeks),
w1 AS (SELECT w FROM ranked WHERE k = 1), w2 AS (SELECT w FROM ranked WHERE k = 2),
tiers(tier) AS (VALUES ('Diamond'), ('Gold'), ('Silver'), ('Bronze')),
r AS (
  SELECT t.tier,
    (SELECT w FROM w1) AS week_start,
    (SELECT 100.0 * avg(CASE WHEN coalesce(first_pitch_type = t.tier, false) THEN 1.0 ELSE 0.0 END)
       FROM call_level WHERE CAST(date_trunc('week', call_date) AS DATE) = (SELECT w FROM w1)) AS rate,
    (SELECT w FROM w2) AS prev_week_start,
    (SELECT 100.0 * avg(CASE WHEN coalesce(first_pitch_type = t.tier, false) THEN 1.0 ELSE 0.0 END)
       FROM call_level WHERE CAST(date_trunc('week', call_date) AS DATE) = (SELECT w FROM w2)) AS prev_rate
  FROM tiers t
)
SELECT *, rate - prev_rate AS delta_pp FROM r
