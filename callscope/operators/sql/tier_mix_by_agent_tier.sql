WITH n AS (
  SELECT CAST(date_trunc('week', call_date) AS DATE) AS period_start, agent_tier,
         first_pitch_type AS tier, count(*) AS n
  FROM call_level WHERE first_pitch_type IS NOT NULL AND agent_tier IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, n * 100.0 / sum(n) OVER (PARTITION BY period_start, agent_tier) AS pct FROM n
