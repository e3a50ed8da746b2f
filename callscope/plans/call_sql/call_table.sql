-- The 64-column call table, assembled from the component statements.
WITH lists AS (
WITH rows AS (
  SELECT *,
         canonical_key IS NULL OR lower(trim(canonical_key)) = 'unknown' AS is_unknown
  FROM pitch_events
  WHERE call_id IS NOT NULL AND product_pitched IS NOT NULL
    AND call_date BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
), lists AS (
  SELECT call_id,
         min(call_date) AS call_date,
         bool_or(coalesce(contains(canonical_key, 'payless'), false)) AS has_payless_pitch,
         coalesce(list(product_pitched ORDER BY pitch_index NULLS FIRST, product_pitched NULLS FIRST,
                       canonical_key NULLS FIRST, plan_category NULLS FIRST)
                  FILTER (WHERE NOT is_unknown), []) AS p,
         coalesce(list(canonical_key ORDER BY pitch_index NULLS FIRST, product_pitched NULLS FIRST,
                       canonical_key NULLS FIRST, plan_category NULLS FIRST)
                  FILTER (WHERE NOT is_unknown), []) AS k,
         coalesce(list(plan_category ORDER BY pitch_index NULLS FIRST, product_pitched NULLS FIRST,
                       canonical_key NULLS FIRST, plan_category NULLS FIRST)
                  FILTER (WHERE NOT is_unknown), []) AS c
  FROM rows GROUP BY call_id
)
SELECT call_id, call_date,
       p AS pitches_in_order, k AS pitches_canonical_in_order, c AS pitches_plan_category_in_order,
       p[1] AS first_pitch, k[1] AS first_pitch_canonical, c[1] AS first_pitch_plan_category,
       has_payless_pitch
FROM lists
), recs AS (
WITH latest AS (
WITH rows AS (
  SELECT TRY_CAST(correlationId AS BIGINT) AS call_id, _timeStamp AS ts,
         outputValueString AS payload
  FROM rank_outputs
  WHERE lower(modelFieldName) = 'agent-assist-product-rank'
    AND correlationId IS NOT NULL AND outputValueString IS NOT NULL
), ranked AS (
  SELECT *, max(ts) OVER (PARTITION BY call_id) AS output_ts,
         row_number() OVER (PARTITION BY call_id ORDER BY ts DESC NULLS LAST, payload DESC) AS rn
  FROM rows WHERE call_id IS NOT NULL
)
SELECT call_id, output_ts, payload FROM ranked WHERE rn = 1
), parsed AS (
  SELECT call_id,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.data') = 'ARRAY'
                   AND json_array_length(payload, '$.data') > 0
                   AND json_type(payload, '$.data[0]') = 'OBJECT'
              THEN json_extract(payload, '$.data[0]') END AS entry
  FROM latest
), cats AS (
  SELECT call_id,
         CASE WHEN json_type(entry, '$.product_category_1') = 'OBJECT' THEN json_extract(entry, '$.product_category_1') END AS c1,
         CASE WHEN json_type(entry, '$.product_category_2') = 'OBJECT' THEN json_extract(entry, '$.product_category_2') END AS c2,
         CASE WHEN json_type(entry, '$.product_category_3') = 'OBJECT' THEN json_extract(entry, '$.product_category_3') END AS c3
  FROM parsed
), slots AS (
  SELECT call_id, c1,
         [struct_pack(name := CASE WHEN json_type(c1, '$.product_1') = 'OBJECT' THEN json_extract_string(c1, '$.product_1.product_name') END,
                      cat := json_extract_string(c1, '$.product_category')),
          struct_pack(name := CASE WHEN json_type(c1, '$.product_2') = 'OBJECT' THEN json_extract_string(c1, '$.product_2.product_name') END,
                      cat := json_extract_string(c1, '$.product_category')),
          struct_pack(name := CASE WHEN json_type(c2, '$.product_1') = 'OBJECT' THEN json_extract_string(c2, '$.product_1.product_name') END,
                      cat := json_extract_string(c2, '$.product_category')),
          struct_pack(name := CASE WHEN json_type(c3, '$.product_1') = 'OBJECT' THEN json_extract_string(c3, '$.product_1.product_name') END,
                      cat := json_extract_string(c3, '$.product_category'))] AS s
  FROM cats
), kept AS (
  SELECT call_id, c1, list_filter(s, lambda x: x.name IS NOT NULL AND x.name <> '') AS k FROM slots
)
SELECT call_id,
       list_transform(k, lambda x: x.name) AS recommended_in_order,
       list_transform(k, lambda x: regexp_replace(lower(trim(x.name)), '[ \t\n\x0B\f\r\-]+', '', 'g')) AS recommended_canonical_in_order,
       list_transform(list_filter(list_transform(k, lambda x: x.cat), lambda t: t IS NOT NULL),
                      lambda t: CASE WHEN t IS NULL THEN NULL
              WHEN lower(trim(t)) LIKE '%fixed%' THEN 'Fixed'
              WHEN lower(trim(t)) LIKE '%tier%' THEN 'Tiered'
              WHEN lower(trim(t)) LIKE '%bund%' THEN 'Bundled'
              WHEN lower(trim(t)) LIKE '%low%' THEN 'Low'
              ELSE upper(substr(regexp_split_to_array(lower(trim(t)), '[ \t\n\x0B\f\r]+')[1], 1, 1))
                   || substr(regexp_split_to_array(lower(trim(t)), '[ \t\n\x0B\f\r]+')[1], 2)
         END) AS recommended_plan_types_in_order,
       CASE WHEN json_extract_string(c1, '$.product_category') IS NULL THEN NULL
              WHEN lower(trim(json_extract_string(c1, '$.product_category'))) LIKE '%fixed%' THEN 'Fixed'
              WHEN lower(trim(json_extract_string(c1, '$.product_category'))) LIKE '%tier%' THEN 'Tiered'
              WHEN lower(trim(json_extract_string(c1, '$.product_category'))) LIKE '%bund%' THEN 'Bundled'
              WHEN lower(trim(json_extract_string(c1, '$.product_category'))) LIKE '%low%' THEN 'Low'
              ELSE upper(substr(regexp_split_to_array(lower(trim(json_extract_string(c1, '$.product_category'))), '[ \t\n\x0B\f\r]+')[1], 1, 1))
                   || substr(regexp_split_to_array(lower(trim(json_extract_string(c1, '$.product_category'))), '[ \t\n\x0B\f\r]+')[1], 2)
         END AS top_recommended_plan_type
FROM kept
), scores AS (
WITH latest AS (
WITH rows AS (
  SELECT TRY_CAST(correlationId AS BIGINT) AS call_id, _timeStamp AS ts,
         outputValueString AS payload
  FROM rank_outputs
  WHERE lower(modelFieldName) = 'agent-assist-product-rank'
    AND correlationId IS NOT NULL AND outputValueString IS NOT NULL
), ranked AS (
  SELECT *, max(ts) OVER (PARTITION BY call_id) AS output_ts,
         row_number() OVER (PARTITION BY call_id ORDER BY ts DESC NULLS LAST, payload DESC) AS rn
  FROM rows WHERE call_id IS NOT NULL
)
SELECT call_id, output_ts, payload FROM ranked WHERE rn = 1
), parsed AS (
  SELECT call_id,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.data') = 'ARRAY'
                   AND json_array_length(payload, '$.data') > 0
                   AND json_type(payload, '$.data[0]') = 'OBJECT'
              THEN json_extract(payload, '$.data[0]') END AS entry
  FROM latest
), maps AS (
  SELECT call_id, json_extract(entry, '$.raw_probabilities') AS rp,
         json_extract(entry, '$.points_weights') AS pw
  FROM parsed
), vals AS (
  SELECT call_id,
         TRY_CAST(trim(json_extract_string(rp, '$."' || list_filter(CASE WHEN json_type(rp) = 'OBJECT' THEN json_keys(rp) END, lambda k: (CASE WHEN lower(trim(k)) LIKE '%fixed%' THEN 'fixed'
                   WHEN lower(trim(k)) LIKE '%tier%' THEN 'tiered'
                   WHEN lower(trim(k)) LIKE '%bund%' THEN 'bundled'
                   WHEN lower(trim(k)) LIKE '%low%' THEN 'low' END) = 'fixed')[-1] || '"')) AS DOUBLE) AS raw_prob_fixed,
         TRY_CAST(trim(json_extract_string(rp, '$."' || list_filter(CASE WHEN json_type(rp) = 'OBJECT' THEN json_keys(rp) END, lambda k: (CASE WHEN lower(trim(k)) LIKE '%fixed%' THEN 'fixed'
                   WHEN lower(trim(k)) LIKE '%tier%' THEN 'tiered'
                   WHEN lower(trim(k)) LIKE '%bund%' THEN 'bundled'
                   WHEN lower(trim(k)) LIKE '%low%' THEN 'low' END) = 'tiered')[-1] || '"')) AS DOUBLE) AS raw_prob_tiered,
         TRY_CAST(trim(json_extract_string(rp, '$."' || list_filter(CASE WHEN json_type(rp) = 'OBJECT' THEN json_keys(rp) END, lambda k: (CASE WHEN lower(trim(k)) LIKE '%fixed%' THEN 'fixed'
                   WHEN lower(trim(k)) LIKE '%tier%' THEN 'tiered'
                   WHEN lower(trim(k)) LIKE '%bund%' THEN 'bundled'
                   WHEN lower(trim(k)) LIKE '%low%' THEN 'low' END) = 'bundled')[-1] || '"')) AS DOUBLE) AS raw_prob_bundled,
         TRY_CAST(trim(json_extract_string(rp, '$."' || list_filter(CASE WHEN json_type(rp) = 'OBJECT' THEN json_keys(rp) END, lambda k: (CASE WHEN lower(trim(k)) LIKE '%fixed%' THEN 'fixed'
                   WHEN lower(trim(k)) LIKE '%tier%' THEN 'tiered'
                   WHEN lower(trim(k)) LIKE '%bund%' THEN 'bundled'
                   WHEN lower(trim(k)) LIKE '%low%' THEN 'low' END) = 'low')[-1] || '"')) AS DOUBLE) AS raw_prob_low,
         TRY_CAST(trim(json_extract_string(pw, '$."' || list_filter(CASE WHEN json_type(pw) = 'OBJECT' THEN json_keys(pw) END, lambda k: (CASE WHEN lower(trim(k)) LIKE '%fixed%' THEN 'fixed'
                   WHEN lower(trim(k)) LIKE '%tier%' THEN 'tiered'
                   WHEN lower(trim(k)) LIKE '%bund%' THEN 'bundled'
                   WHEN lower(trim(k)) LIKE '%low%' THEN 'low' END) = 'fixed')[-1] || '"')) AS DOUBLE) AS w_fixed,
         TRY_CAST(trim(json_extract_string(pw, '$."' || list_filter(CASE WHEN json_type(pw) = 'OBJECT' THEN json_keys(pw) END, lambda k: (CASE WHEN lower(trim(k)) LIKE '%fixed%' THEN 'fixed'
                   WHEN lower(trim(k)) LIKE '%tier%' THEN 'tiered'
                   WHEN lower(trim(k)) LIKE '%bund%' THEN 'bundled'
                   WHEN lower(trim(k)) LIKE '%low%' THEN 'low' END) = 'tiered')[-1] || '"')) AS DOUBLE) AS w_tiered,
         TRY_CAST(trim(json_extract_string(pw, '$."' || list_filter(CASE WHEN json_type(pw) = 'OBJECT' THEN json_keys(pw) END, lambda k: (CASE WHEN lower(trim(k)) LIKE '%fixed%' THEN 'fixed'
                   WHEN lower(trim(k)) LIKE '%tier%' THEN 'tiered'
                   WHEN lower(trim(k)) LIKE '%bund%' THEN 'bundled'
                   WHEN lower(trim(k)) LIKE '%low%' THEN 'low' END) = 'bundled')[-1] || '"')) AS DOUBLE) AS w_bundled,
         TRY_CAST(trim(json_extract_string(pw, '$."' || list_filter(CASE WHEN json_type(pw) = 'OBJECT' THEN json_keys(pw) END, lambda k: (CASE WHEN lower(trim(k)) LIKE '%fixed%' THEN 'fixed'
                   WHEN lower(trim(k)) LIKE '%tier%' THEN 'tiered'
                   WHEN lower(trim(k)) LIKE '%bund%' THEN 'bundled'
                   WHEN lower(trim(k)) LIKE '%low%' THEN 'low' END) = 'low')[-1] || '"')) AS DOUBLE) AS w_low
  FROM maps
), ep AS (
  SELECT call_id, raw_prob_fixed, raw_prob_tiered, raw_prob_bundled, raw_prob_low,
         raw_prob_fixed * w_fixed AS expected_points_fixed,
         raw_prob_tiered * w_tiered AS expected_points_tiered,
         raw_prob_bundled * w_bundled AS expected_points_bundled,
         raw_prob_low * w_low AS expected_points_low
  FROM vals
), ranked AS (
  SELECT *, list_sort(list_filter([expected_points_fixed, expected_points_tiered,
                                   expected_points_bundled, expected_points_low],
                                  lambda x: x IS NOT NULL), 'DESC') AS r
  FROM ep
)
SELECT call_id, raw_prob_fixed, raw_prob_tiered, raw_prob_bundled, raw_prob_low,
       expected_points_fixed, expected_points_tiered, expected_points_bundled, expected_points_low,
       r[1] - r[2] AS expected_points_gap_1_2, r[2] - r[3] AS expected_points_gap_2_3
FROM ranked
), centers AS (
  SELECT DISTINCT call_id FROM agent_calls
  WHERE call_id IS NOT NULL AND center_location IN ('Harborview', 'Kestrel Point', 'Marlow Ridge')
), target AS (
  SELECT DISTINCT s.call_id FROM frontend_sessions s JOIN centers c ON s.call_id = c.call_id
  WHERE s.session_start_date IS NOT NULL
    AND CAST(s.session_start_date AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
), failed AS (
  SELECT DISTINCT call_id FROM qualification_results
  WHERE call_id IS NOT NULL AND providerName IN ('Halvarden Electric', 'Dunmere Energy')
    AND upper(trim(response)) = 'FAILURE'
    AND CAST(event_ts AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
), views AS (
SELECT callId AS call_id,
       bool_or(moduleName = 'top_rec_pitch') AS has_top_rec_pitch_view,
       bool_or(moduleName = 'slide_recs_pitch') AS has_slide_recs_pitch_view,
       bool_or(moduleName = 'all_plans_pitch') AS has_all_plans_pitch_view
FROM element_views
WHERE callId IS NOT NULL
  AND CAST(event_ts AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
  AND moduleName IN ('top_rec_pitch', 'slide_recs_pitch', 'all_plans_pitch')
GROUP BY callId
), agents AS (
WITH centers AS (
  SELECT call_id, min(center_location) AS center_location FROM agent_calls
  WHERE call_id IS NOT NULL
    AND center_location IN ('Harborview', 'Kestrel Point', 'Marlow Ridge')
  GROUP BY call_id
), ranked AS (
  SELECT r.call_id, c.center_location, r.order_count, r.agent_tier, r.agent_name,
         row_number() OVER (PARTITION BY r.call_id
                            ORDER BY r.order_count DESC NULLS LAST, r.agent_name ASC NULLS LAST,
                                     r.agent_tier ASC NULLS LAST) AS rn
  FROM agent_call_report r JOIN centers c ON r.call_id = c.call_id
)
SELECT call_id, center_location, order_count, agent_tier, agent_name,
       CASE WHEN order_count > 0 THEN 1.0 ELSE 0.0 END AS order_rate
FROM ranked WHERE rn = 1
), pg AS (
WITH pts AS (
  SELECT call_id, TRY_CAST(trim(points) AS DOUBLE) AS points, CAST(NULL AS DOUBLE) AS gcv
  FROM order_points WHERE call_id IS NOT NULL
), gcv AS (
  SELECT call_id, CAST(NULL AS DOUBLE) AS points, gcv_v2 AS gcv
  FROM plan_orders WHERE call_id IS NOT NULL AND gcv_v2 IS NOT NULL
), allrows AS (
  SELECT * FROM pts WHERE points IS NOT NULL UNION ALL SELECT * FROM gcv
)
SELECT call_id, sum(points) AS points, sum(gcv) AS gcv FROM allrows GROUP BY call_id
), obj AS (
WITH centers AS (
  SELECT DISTINCT call_id FROM agent_calls
  WHERE call_id IS NOT NULL
    AND center_location IN ('Harborview', 'Kestrel Point', 'Marlow Ridge')
), ranked AS (
  SELECT s.call_id, s.objection_reason,
         row_number() OVER (PARTITION BY s.call_id
                            ORDER BY s.session_start_date DESC,
                                     s.objection_reason DESC NULLS LAST) AS rn
  FROM frontend_sessions s JOIN centers c ON s.call_id = c.call_id
  WHERE s.session_start_date IS NOT NULL
    AND CAST(s.session_start_date AS DATE) BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
)
SELECT call_id, objection_reason FROM ranked WHERE rn = 1
), attrs AS (
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY call_id
                               ORDER BY call_start_ts NULLS FIRST, web_session_id NULLS FIRST,
                                        ivr_split_name NULLS FIRST, mover_switcher NULLS FIRST,
                                        talk_time_minutes NULLS FIRST) AS rn
  FROM call_records WHERE call_id IS NOT NULL
)
SELECT call_id,
       CASE WHEN web_session_id IS NULL THEN 'SERP' ELSE 'Site' END AS site_serp,
       CASE
         WHEN ivr_split_name IN ('natural_marketingbucket', 'natural_marketingbucket_serp') THEN 'Natural'
         WHEN ivr_split_name IN ('brandpartner_marketingbucket', 'brandpartner_marketingbucket_serp') THEN 'Brand-Partner'
         WHEN ivr_split_name IN ('generic_marketingbucket', 'generic_marketingbucket_serp') THEN 'Generic'
         WHEN ivr_split_name IN ('aggregator_marketingbucket', 'aggregator_marketingbucket_serp') THEN 'Aggregator'
         WHEN ivr_split_name IN ('competitor_marketingbucket', 'competitor_marketingbucket_serp') THEN 'Competitor'
         WHEN ivr_split_name IN ('dereg_utility_check', 'dereg_utility_check_serp') THEN 'Utility'
         WHEN ivr_split_name IN ('pmax_marketingbucket', 'pmax_marketingbucket_serp') THEN 'PMax'
         WHEN ivr_split_name IN ('nrg_bucket', 'nrg_bucket_serp') THEN 'NRG'
         ELSE 'Other Bucket'
       END AS marketing_bucket,
       mover_switcher, talk_time_minutes
FROM ranked WHERE rn = 1
), sold AS (
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY call_id
                               ORDER BY product_id ASC NULLS LAST, product_name, order_id) AS rn
  FROM plan_orders WHERE call_id IS NOT NULL AND product_name IS NOT NULL
), pts AS (
  SELECT call_id, max(TRY_CAST(trim(points) AS DOUBLE)) AS sold_product_points
  FROM order_points WHERE call_id IS NOT NULL GROUP BY call_id
)
SELECT r.call_id,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         regexp_replace(lower(trim(r.product_name)), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'),
         '[ \t\n\x0B\f\r]+', ' ', 'g'),
         '[ \t\n\x0B\f\r]+prepay$', ''), '[ \t\n\x0B\f\r]+plan$', ''),
         '[ \t\n\x0B\f\r]+[0-9]+$', '') AS sold_product_canon_noterm,
       r.product_name AS sold_plan_name, r.supplier_name AS sold_partner_name,
       p.sold_product_points
FROM ranked r LEFT JOIN pts p ON r.call_id = p.call_id
WHERE r.rn = 1
), lookup AS (
WITH keys AS (
  SELECT plan_id,
         regexp_replace(lower(trim(coalesce(supplier_name, '') || plan_name)),
                        '[ \t\n\x0B\f\r\-]+', '', 'g') AS plan_canonical_key
  FROM plan_master WHERE plan_id IS NOT NULL
), sold AS (
  SELECT DISTINCT call_id, product_id FROM plan_orders
  WHERE call_id IS NOT NULL AND product_id IS NOT NULL
), pts AS (
  SELECT call_id, TRY_CAST(trim(points) AS DOUBLE) AS points FROM order_points
  WHERE call_id IS NOT NULL AND TRY_CAST(trim(points) AS DOUBLE) IS NOT NULL
), matched AS (
  SELECT k.plan_canonical_key, s.call_id, p.points
  FROM sold s JOIN keys k ON s.product_id = k.plan_id JOIN pts p ON s.call_id = p.call_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plan_canonical_key
                               ORDER BY call_id DESC, points DESC) AS rn
  FROM matched
)
SELECT plan_canonical_key, points AS first_pitch_plan_points FROM ranked WHERE rn = 1
), base AS (
  SELECT l.call_id, l.call_date, l.pitches_in_order, l.pitches_canonical_in_order,
         l.pitches_plan_category_in_order, l.first_pitch, l.first_pitch_canonical,
         l.first_pitch_plan_category, l.has_payless_pitch,
         r.recommended_in_order, r.recommended_canonical_in_order,
         r.recommended_plan_types_in_order, r.top_recommended_plan_type,
         s.raw_prob_fixed, s.raw_prob_tiered, s.raw_prob_bundled, s.raw_prob_low,
         s.expected_points_fixed, s.expected_points_tiered, s.expected_points_bundled,
         s.expected_points_low, s.expected_points_gap_1_2, s.expected_points_gap_2_3,
         t.call_id IS NOT NULL AS in_frontend_target,
         f.call_id IS NOT NULL AS failed_qualification,
         coalesce(v.has_top_rec_pitch_view, false) AS has_top_rec_pitch_view,
         coalesce(v.has_slide_recs_pitch_view, false) AS has_slide_recs_pitch_view,
         coalesce(v.has_all_plans_pitch_view, false) AS has_all_plans_pitch_view,
         a.center_location, a.order_count, a.agent_tier, a.agent_name, a.order_rate,
         coalesce(pg.points, 0.0) AS points, coalesce(pg.gcv, 0.0) AS gcv,
         o.objection_reason, ca.site_serp, ca.marketing_bucket, ca.mover_switcher,
         ca.talk_time_minutes,
         so.sold_product_canon_noterm, so.sold_plan_name, so.sold_partner_name,
         so.sold_product_points, lk.first_pitch_plan_points,
         nullif(r.recommended_canonical_in_order[1], '') AS rec1,
         nullif(r.recommended_canonical_in_order[2], '') AS rec2,
         nullif(r.recommended_canonical_in_order[3], '') AS rec3,
         nullif(r.recommended_canonical_in_order[4], '') AS rec4,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(lower(trim(r.recommended_in_order[1])), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'),
           '[ \t\n\x0B\f\r]+', ' ', 'g'), '[ \t\n\x0B\f\r]+prepay$', ''), '[ \t\n\x0B\f\r]+plan$', ''), '[ \t\n\x0B\f\r]+[0-9]+$', '') AS r1,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(lower(trim(r.recommended_in_order[2])), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'),
           '[ \t\n\x0B\f\r]+', ' ', 'g'), '[ \t\n\x0B\f\r]+prepay$', ''), '[ \t\n\x0B\f\r]+plan$', ''), '[ \t\n\x0B\f\r]+[0-9]+$', '') AS r2,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(lower(trim(r.recommended_in_order[3])), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'),
           '[ \t\n\x0B\f\r]+', ' ', 'g'), '[ \t\n\x0B\f\r]+prepay$', ''), '[ \t\n\x0B\f\r]+plan$', ''), '[ \t\n\x0B\f\r]+[0-9]+$', '') AS r3,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(lower(trim(r.recommended_in_order[4])), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'),
           '[ \t\n\x0B\f\r]+', ' ', 'g'), '[ \t\n\x0B\f\r]+prepay$', ''), '[ \t\n\x0B\f\r]+plan$', ''), '[ \t\n\x0B\f\r]+[0-9]+$', '') AS r4
  FROM lists l
  JOIN recs r ON l.call_id = r.call_id
  LEFT JOIN scores s ON l.call_id = s.call_id
  LEFT JOIN target t ON l.call_id = t.call_id
  LEFT JOIN failed f ON l.call_id = f.call_id
  LEFT JOIN views v ON l.call_id = v.call_id
  LEFT JOIN agents a ON l.call_id = a.call_id
  LEFT JOIN pg ON l.call_id = pg.call_id
  LEFT JOIN obj o ON l.call_id = o.call_id
  LEFT JOIN attrs ca ON l.call_id = ca.call_id
  LEFT JOIN sold so ON l.call_id = so.call_id
  LEFT JOIN lookup lk ON l.first_pitch_canonical = lk.plan_canonical_key
  WHERE len(l.pitches_in_order) > 0 AND len(r.recommended_in_order) > 0
), tiered AS (
  SELECT *,
         coalesce(first_pitch_canonical IS NOT NULL AND rec1 IS NOT NULL AND instr(first_pitch_canonical, rec1) > 0, false) AS pitched_top_rec_first,
         first_pitch_canonical IS NOT NULL AND rec1 IS NOT NULL AND NOT coalesce(first_pitch_canonical IS NOT NULL AND rec1 IS NOT NULL AND instr(first_pitch_canonical, rec1) > 0, false)
           AND (coalesce(first_pitch_canonical IS NOT NULL AND rec2 IS NOT NULL AND instr(first_pitch_canonical, rec2) > 0, false) OR coalesce(first_pitch_canonical IS NOT NULL AND rec3 IS NOT NULL AND instr(first_pitch_canonical, rec3) > 0, false)
                OR coalesce(first_pitch_canonical IS NOT NULL AND rec4 IS NOT NULL AND instr(first_pitch_canonical, rec4) > 0, false)) AS pitched_slide_rec_first,
         first_pitch_canonical IS NOT NULL AND NOT (coalesce(first_pitch_canonical IS NOT NULL AND rec1 IS NOT NULL AND instr(first_pitch_canonical, rec1) > 0, false)
           OR coalesce(first_pitch_canonical IS NOT NULL AND rec2 IS NOT NULL AND instr(first_pitch_canonical, rec2) > 0, false) OR coalesce(first_pitch_canonical IS NOT NULL AND rec3 IS NOT NULL AND instr(first_pitch_canonical, rec3) > 0, false)
           OR coalesce(first_pitch_canonical IS NOT NULL AND rec4 IS NOT NULL AND instr(first_pitch_canonical, rec4) > 0, false)) AS pitched_all_plans_first,
         CASE WHEN first_pitch_canonical IS NULL THEN NULL WHEN coalesce(first_pitch_canonical IS NOT NULL AND rec1 IS NOT NULL AND instr(first_pitch_canonical, rec1) > 0, false) THEN 'Diamond' WHEN coalesce(first_pitch_canonical IS NOT NULL AND rec2 IS NOT NULL AND instr(first_pitch_canonical, rec2) > 0, false) OR coalesce(first_pitch_canonical IS NOT NULL AND rec3 IS NOT NULL AND instr(first_pitch_canonical, rec3) > 0, false) OR coalesce(first_pitch_canonical IS NOT NULL AND rec4 IS NOT NULL AND instr(first_pitch_canonical, rec4) > 0, false) THEN 'Gold' WHEN coalesce(first_pitch_plan_points >= 25, false) THEN 'Silver' ELSE 'Bronze' END AS first_pitch_type,
         list_transform(pitches_canonical_in_order, lambda k: CASE WHEN k IS NULL THEN NULL WHEN coalesce(k IS NOT NULL AND rec1 IS NOT NULL AND instr(k, rec1) > 0, false) THEN 'Diamond' WHEN coalesce(k IS NOT NULL AND rec2 IS NOT NULL AND instr(k, rec2) > 0, false) OR coalesce(k IS NOT NULL AND rec3 IS NOT NULL AND instr(k, rec3) > 0, false) OR coalesce(k IS NOT NULL AND rec4 IS NOT NULL AND instr(k, rec4) > 0, false) THEN 'Gold' WHEN coalesce(first_pitch_plan_points >= 25, false) THEN 'Silver' ELSE 'Bronze' END) AS pitch_types_in_order,
         coalesce(first_pitch_plan_category = top_recommended_plan_type, false) AS product_type_adhered,
         CASE WHEN order_count IS NULL OR order_count = 0 OR sold_product_canon_noterm IS NULL THEN NULL
              WHEN coalesce(sold_product_canon_noterm = r1, false) THEN 'Diamond'
              WHEN coalesce(sold_product_canon_noterm = r2, false) OR coalesce(sold_product_canon_noterm = r3, false)
                   OR coalesce(sold_product_canon_noterm = r4, false) THEN 'Gold'
              WHEN coalesce(sold_product_points >= 25, false) THEN 'Silver'
              ELSE 'Bronze' END AS sale_type,
         len(list_filter(recommended_plan_types_in_order, lambda t: lower(trim(t)) = 'low')) > 0 AS has_low_rec,
         CASE WHEN coalesce(order_count > 0, false) AND len(pitches_in_order) = 1 THEN points ELSE 0.0 END AS points_on_first_pitch,
         CASE WHEN coalesce(order_count > 0, false) AND len(pitches_in_order) = 1 THEN gcv ELSE 0.0 END AS gcv_on_first_pitch
  FROM base
), flagged AS (
  SELECT *,
         CASE WHEN pitched_top_rec_first AND has_top_rec_pitch_view THEN 1.0 ELSE 0.0 END AS adhered_call,
         CASE WHEN pitched_slide_rec_first AND has_slide_recs_pitch_view THEN 1.0 ELSE 0.0 END AS slide_call
  FROM tiered
), classified AS (
  SELECT *,
         CASE WHEN has_all_plans_pitch_view AND adhered_call = 0 AND slide_call = 0 THEN 1.0 ELSE 0.0 END AS all_plans_call
  FROM flagged
), calls AS (
  SELECT *,
         adhered_call = 1 AS plan_adhered, pitched_slide_rec_first AS slide_first,
         pitched_all_plans_first AS all_plans_first,
         all_plans_call = 1 AS all_plans_product_type_adhered,
         CASE WHEN adhered_call = 1 THEN 'Adherence' WHEN slide_call = 1 THEN 'Slide'
              WHEN all_plans_call = 1 THEN 'All Plans' ELSE 'Unclassified' END AS classification_bucket,
         CASE WHEN in_frontend_target AND NOT failed_qualification AND NOT has_payless_pitch
                   AND NOT has_low_rec THEN 1 ELSE 0 END AS happy_path
  FROM classified
), agent_avg AS (
  SELECT agent_name, avg(points_on_first_pitch) AS avg_points_on_first_pitch
  FROM calls WHERE agent_name IS NOT NULL GROUP BY agent_name
), quartiles AS (
  SELECT *, ntile(4) OVER (ORDER BY avg_points_on_first_pitch DESC NULLS LAST, agent_name) AS performance_quartile
  FROM agent_avg
)
SELECT c.call_id, c.center_location, c.agent_name, c.agent_tier, q.performance_quartile,
       q.avg_points_on_first_pitch, c.call_date, c.order_count, c.order_rate, c.points,
       c.points_on_first_pitch, c.gcv, c.gcv_on_first_pitch, c.objection_reason, c.site_serp,
       c.marketing_bucket, c.mover_switcher, c.talk_time_minutes, c.pitches_in_order,
       c.pitches_canonical_in_order, c.pitches_plan_category_in_order, c.first_pitch,
       c.first_pitch_canonical, c.first_pitch_plan_category, c.recommended_in_order,
       c.recommended_canonical_in_order, c.recommended_plan_types_in_order,
       c.top_recommended_plan_type, c.raw_prob_fixed, c.raw_prob_tiered, c.raw_prob_bundled,
       c.raw_prob_low, c.expected_points_fixed, c.expected_points_tiered,
       c.expected_points_bundled, c.expected_points_low, c.expected_points_gap_1_2,
       c.expected_points_gap_2_3, c.has_top_rec_pitch_view, c.has_slide_recs_pitch_view,
       c.has_all_plans_pitch_view, c.pitched_top_rec_first, c.pitched_slide_rec_first,
       c.pitched_all_plans_first, c.product_type_adhered, c.plan_adhered, c.slide_first,
       c.all_plans_first, c.all_plans_product_type_adhered, c.adhered_call, c.slide_call,
       c.all_plans_call, c.classification_bucket, c.first_pitch_type, c.pitch_types_in_order,
       c.sale_type, c.sold_plan_name, c.sold_partner_name, c.first_pitch_plan_points,
       c.in_frontend_target, c.failed_qualification, c.has_payless_pitch, c.has_low_rec,
       c.happy_path
FROM calls c LEFT JOIN quartiles q ON c.agent_name = q.agent_name
