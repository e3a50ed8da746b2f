-- Pitched keys that the catalogue lacks, each compared with every catalogue key.
-- levenshtein counts bytes, so the one character of two bytes is replaced.
WITH keys AS (SELECT DISTINCT plan_canonical_key AS k FROM @plan_canonical_keys@),
gaps AS (
  SELECT canonical_key, count(*) AS pitches, count(DISTINCT call_id) AS calls FROM pitch_events
  WHERE call_id IS NOT NULL AND product_pitched IS NOT NULL AND call_date BETWEEN DATE '2026-02-16' AND DATE '2026-06-28'
    AND lower(trim(canonical_key)) <> 'unknown' AND canonical_key NOT IN (SELECT k FROM keys)
  GROUP BY 1
), ranked AS (
  SELECT g.*, k, row_number() OVER (PARTITION BY canonical_key ORDER BY d, k) AS n, d
  FROM gaps g
  LEFT JOIN LATERAL (SELECT k, levenshtein(replace(g.canonical_key, 'é', '~'), replace(k, 'é', '~')) AS d FROM keys) ON true
)
SELECT canonical_key, pitches, calls, k AS nearest_plan_key, CAST(d AS INTEGER) AS distance FROM ranked WHERE n = 1
