WITH span AS (SELECT min(call_date) AS lo, max(call_date) AS hi FROM call_level),
s AS (SELECT lo, hi, CAST(hi - CAST(isodow(hi) % 7 AS INTEGER) AS DATE) AS sun FROM span),
p1 AS (
  SELECT lo, hi,
         CASE WHEN greatest(sun - 6, lo) > sun THEN hi ELSE greatest(sun - 6, lo) END AS ps,
         CASE WHEN greatest(sun - 6, lo) > sun THEN hi ELSE sun END AS pe
  FROM s
), p2 AS (
  SELECT *, greatest(ps - 28, lo) AS qs, ps - 1 AS qe, CAST(greatest(1, ((hi - lo) + 1) // 2) AS INTEGER) AS k
  FROM p1
), periods AS (
  SELECT CASE WHEN lo = hi THEN lo WHEN qs <= qe THEN qs ELSE lo END AS pre_start,
         CASE WHEN lo = hi THEN lo WHEN qs <= qe THEN qe WHEN lo + k > hi THEN lo
              ELSE lo + k - 1 END AS pre_end,
         CASE WHEN lo = hi THEN lo WHEN qs <= qe THEN ps WHEN lo + k > hi THEN hi
              ELSE lo + k END AS post_start,
         CASE WHEN lo = hi THEN hi WHEN qs <= qe THEN pe ELSE hi END AS post_end
  FROM p2
), tagged AS (
  SELECT c.*, c.call_date BETWEEN p.pre_start AND p.pre_end AS in_pre,
         c.call_date BETWEEN p.post_start AND p.post_end AS in_post
  FROM call_level c, periods p
)
SELECT CAST(pre_start AS DATE) AS pre_start, CAST(pre_end AS DATE) AS pre_end,
       CAST(post_start AS DATE) AS post_start, CAST(post_end AS DATE) AS post_end
FROM periods
