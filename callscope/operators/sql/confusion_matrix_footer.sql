WITH fp AS (
  SELECT first_pitch_type AS tier,
         list_filter(recommended_plan_types_in_order, lambda t: t IN ('Fixed', 'Tiered', 'Bundled')) AS l,
         CASE WHEN regexp_matches(trim(first_pitch_plan_category), '(?i)\bFixed\b') THEN 'Fixed'
              WHEN regexp_matches(trim(first_pitch_plan_category), '(?i)\bTiered\b') THEN 'Tiered'
              WHEN regexp_matches(trim(first_pitch_plan_category), '(?i)\bBundled\b') THEN 'Bundled' END AS f,
         CASE WHEN regexp_matches(trim(top_recommended_plan_type), '(?i)\bFixed\b') THEN 'Fixed'
              WHEN regexp_matches(trim(top_recommended_plan_type), '(?i)\bTiered\b') THEN 'Tiered'
              WHEN regexp_matches(trim(top_recommended_plan_type), '(?i)\bBundled\b') THEN 'Bundled' END AS col_label
  FROM call_level
  WHERE top_recommended_plan_type IS NOT NULL AND len(recommended_plan_types_in_order) > 0
    AND first_pitch_type IS NOT NULL
), fpl AS (
  SELECT tier, col_label, CASE WHEN tier = 'Diamond' THEN coalesce(l[1], f)
                   WHEN tier = 'Gold' THEN coalesce(list_filter(l[2:], lambda t: t = f)[1], l[2], f)
                   ELSE 'Other' END AS row_label FROM fp
), sl AS (
  SELECT sale_type AS tier,
         list_filter(recommended_plan_types_in_order, lambda t: t IN ('Fixed', 'Tiered', 'Bundled')) AS l,
         CASE WHEN regexp_matches(trim(top_recommended_plan_type), '(?i)\bFixed\b') THEN 'Fixed'
              WHEN regexp_matches(trim(top_recommended_plan_type), '(?i)\bTiered\b') THEN 'Tiered'
              WHEN regexp_matches(trim(top_recommended_plan_type), '(?i)\bBundled\b') THEN 'Bundled' END AS col_label
  FROM call_level
  WHERE top_recommended_plan_type IS NOT NULL AND len(recommended_plan_types_in_order) > 0
    AND coalesce(order_count > 0, false) AND sale_type IS NOT NULL
), sll AS (
  SELECT tier, col_label, CASE WHEN tier = 'Diamond' THEN l[1] WHEN tier = 'Gold' THEN l[2]
                   ELSE 'Other' END AS row_label FROM sl
), both_modes AS (
  SELECT 'first_pitch' AS mode, * FROM fpl WHERE row_label IS NOT NULL AND col_label IS NOT NULL
  UNION ALL
  SELECT 'sale', * FROM sll WHERE row_label IS NOT NULL AND col_label IS NOT NULL
), modes(mode) AS (VALUES ('first_pitch'), ('sale'))
SELECT modes.mode, count(b.tier) AS total_calls,
       count(*) FILTER (WHERE b.tier = 'Diamond') AS diamond,
       count(*) FILTER (WHERE b.tier = 'Gold') AS gold,
       count(*) FILTER (WHERE b.row_label = 'Other') AS other
FROM modes LEFT JOIN both_modes b ON b.mode = modes.mode
GROUP BY 1
