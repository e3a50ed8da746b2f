-- Model probabilities, expected points and top-score gaps per call.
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
