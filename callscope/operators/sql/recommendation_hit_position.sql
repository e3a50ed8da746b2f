WITH r AS (
  SELECT call_id, pitches_canonical_in_order AS keys,
         nullif(recommended_canonical_in_order[1], '') AS r1,
         nullif(recommended_canonical_in_order[2], '') AS r2,
         nullif(recommended_canonical_in_order[3], '') AS r3,
         nullif(recommended_canonical_in_order[4], '') AS r4
  FROM call_level
), s AS (
  SELECT call_id,
         list_transform(keys, lambda k:
           CASE WHEN k IS NOT NULL AND r1 IS NOT NULL AND instr(k, r1) > 0 THEN 1
                WHEN k IS NOT NULL AND r2 IS NOT NULL AND instr(k, r2) > 0 THEN 2
                WHEN k IS NOT NULL AND r3 IS NOT NULL AND instr(k, r3) > 0 THEN 3
                WHEN k IS NOT NULL AND r4 IS NOT NULL AND instr(k, r4) > 0 THEN 4 END) AS slots
  FROM r
)
SELECT call_id, list_min(slots) AS hit_slot,
       list_position(list_transform(slots, lambda x: x IS NOT NULL), true) AS hit_pitch_position
FROM s
