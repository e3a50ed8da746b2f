WITH v AS (SELECT expected_points_gap_1_2 AS x FROM call_level WHERE expected_points_gap_1_2 IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 40.0 AS w FROM v),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1 WHEN v.x >= b.hi THEN 40
              ELSE least(CAST(floor((v.x - b.lo) / b.w) AS INTEGER) + 1, 40) END AS bin
  FROM v, b
), bins AS (SELECT range + 1 AS bin FROM range(40))
SELECT bins.bin, b.lo + (bins.bin - 1) * b.w AS lower, b.lo + bins.bin * b.w AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n
FROM bins, b WHERE b.lo IS NOT NULL
