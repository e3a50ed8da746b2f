-- Latest ranking output per call (null timestamps lowest; ties by payload).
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
