WITH kept AS (
  SELECT order_count, gcv, first_pitch_type,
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
), labelled AS (
  SELECT *, CASE WHEN first_pitch_type = 'Diamond' THEN coalesce(l[1], f)
                 WHEN first_pitch_type = 'Gold'
                   THEN coalesce(list_filter(l[2:], lambda t: t = f)[1], l[2], f)
                 ELSE 'Other' END AS row_label
  FROM kept
), cells AS (
  SELECT r.row_label, c.col_label FROM (VALUES ('Fixed'), ('Tiered'), ('Bundled'), ('Other')) r(row_label),
       (VALUES ('Fixed'), ('Tiered'), ('Bundled')) c(col_label)
), good AS (SELECT * FROM labelled WHERE row_label IS NOT NULL AND col_label IS NOT NULL)
SELECT cells.row_label, cells.col_label, count(g.gcv) AS n,
       100.0 * avg(CASE WHEN g.gcv IS NULL THEN NULL WHEN coalesce(g.order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS cr_pct,
       CASE WHEN count(g.gcv) > 0 THEN count(g.gcv) * 100.0 / (SELECT count(*) FROM good) END AS share_pct,
       CASE WHEN count(g.gcv) > 0 THEN sum(g.gcv) / count(g.gcv) END AS avg_gcv
FROM cells LEFT JOIN good g ON g.row_label = cells.row_label AND g.col_label = cells.col_label
GROUP BY 1, 2
