WITH weekly AS (
  SELECT center_location, CAST(date_trunc('week', call_date) AS DATE) AS week_start,
         count(*) AS sales, count(*) FILTER (WHERE sale_type = 'Diamond') AS hits
  FROM call_level
  WHERE order_count > 0 AND sale_type IS NOT NULL AND center_location IS NOT NULL
  GROUP BY 1, 2
), w AS (
  SELECT *,
         coalesce(sum(sales) OVER (PARTITION BY center_location ORDER BY week_start
                                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING
                                             AND INTERVAL 1 DAY PRECEDING), 0) AS baseline_sales,
         sum(hits) OVER (PARTITION BY center_location ORDER BY week_start
                         RANGE BETWEEN INTERVAL 28 DAYS PRECEDING
                                   AND INTERVAL 1 DAY PRECEDING) AS base_hits
  FROM weekly
)
SELECT center_location, week_start, sales, hits * 100.0 / sales AS tier_pct, baseline_sales,
       CASE WHEN baseline_sales > 0 THEN base_hits * 100.0 / baseline_sales END AS baseline_tier_pct,
       hits * 100.0 / sales
         - CASE WHEN baseline_sales > 0 THEN base_hits * 100.0 / baseline_sales END AS delta_pp
FROM w
