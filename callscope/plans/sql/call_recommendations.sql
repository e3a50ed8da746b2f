-- Recommendation lists parsed from each call's latest ranking payload.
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
