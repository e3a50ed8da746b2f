-- Tier sold by tier pitched first; every pair appears.
WITH pitched AS (SELECT unnest(['Diamond', 'Gold', 'Silver', 'Bronze']) AS pitched_tier, unnest(range(4)) AS i),
sold AS (SELECT unnest(['Diamond', 'Gold', 'Silver', 'Bronze', 'Unknown', 'No Sale']) AS sold_tier, unnest(range(6)) AS j),
calls AS (
  SELECT first_pitch_type AS pitched_tier, gcv,
         CASE WHEN sale_type IS NOT NULL THEN sale_type WHEN order_count > 0 THEN 'Unknown' ELSE 'No Sale' END AS sold_tier
  FROM call_level WHERE first_pitch_type IS NOT NULL
), counted AS (SELECT pitched_tier, sold_tier, count(*) AS n, avg(gcv) AS gcv FROM calls GROUP BY 1, 2)
SELECT CAST(6 * i + j + 1 AS INTEGER) AS position, p.pitched_tier, s.sold_tier, coalesce(n, 0) AS calls,
       100.0 * coalesce(n, 0) / nullif(sum(n) OVER (PARTITION BY p.pitched_tier), 0) AS pct, gcv AS gcv_per_call
FROM pitched p CROSS JOIN sold s LEFT JOIN counted c ON c.pitched_tier = p.pitched_tier AND c.sold_tier = s.sold_tier
