WITH card AS (
  SELECT agent_name, count(*) AS calls,
         100.0 * avg(CASE WHEN coalesce(first_pitch_type = 'Diamond', false) THEN 1.0 ELSE 0.0 END) AS diamond_pct,
         100.0 * avg(CASE WHEN coalesce(first_pitch_type = 'Gold', false) THEN 1.0 ELSE 0.0 END) AS gold_pct,
         100.0 * avg(CASE WHEN coalesce(first_pitch_type = 'Silver', false) THEN 1.0 ELSE 0.0 END) AS silver_pct,
         100.0 * avg(CASE WHEN coalesce(first_pitch_type = 'Bronze', false) THEN 1.0 ELSE 0.0 END) AS bronze_pct,
         100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) AS first_pitch_cr, 100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS overall_cr, avg(gcv) AS gcv_per_call,
         avg(gcv_on_first_pitch) AS gcv_per_first_pitch, avg(points) AS points_per_call
  FROM call_level WHERE agent_name IS NOT NULL GROUP BY 1
), v AS (
  SELECT 'diamond_pct' AS metric, diamond_pct AS x FROM card WHERE diamond_pct IS NOT NULL
  UNION ALL SELECT 'gcv_per_call', gcv_per_call FROM card WHERE gcv_per_call IS NOT NULL
), b AS (
  SELECT metric, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20.0 AS w FROM v GROUP BY metric
), binned AS (
  SELECT v.metric, CASE WHEN b.hi = b.lo THEN 1 WHEN v.x >= b.hi THEN 20
                        ELSE least(CAST(floor((v.x - b.lo) / b.w) AS INTEGER) + 1, 20) END AS bin
  FROM v JOIN b USING (metric)
), bins AS (SELECT range + 1 AS bin FROM range(20))
SELECT b.metric, bins.bin, b.lo + (bins.bin - 1) * b.w AS lower, b.lo + bins.bin * b.w AS upper,
       (SELECT count(*) FROM binned WHERE binned.metric = b.metric AND binned.bin = bins.bin) AS n
FROM b, bins
