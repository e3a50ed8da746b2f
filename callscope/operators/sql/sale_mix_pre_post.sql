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
), labelled AS (
  SELECT t.*, substr(CASE WHEN trim(sold_partner_name) IS NULL
                               OR lower(trim(sold_partner_name)) IN ('', 'none', 'nan', 'null')
                          THEN '(Unknown)' ELSE trim(sold_partner_name) END, 1, 100) AS label
  FROM tagged t WHERE order_count > 0
), top AS (
  SELECT label FROM labelled GROUP BY label ORDER BY count(*) DESC, label LIMIT 5
), grouped AS (
  SELECT in_pre, in_post,
         CASE WHEN label IN (SELECT label FROM top) THEN label ELSE 'Other' END AS "group"
  FROM labelled WHERE in_pre OR in_post
), tot AS (
  SELECT count(*) FILTER (WHERE in_pre) AS t_pre, count(*) FILTER (WHERE in_post) AS t_post
  FROM grouped
), n AS (
  SELECT "group", count(*) FILTER (WHERE in_pre) AS n_pre, count(*) FILTER (WHERE in_post) AS n_post
  FROM grouped GROUP BY 1
), shares AS (
  SELECT "group",
         coalesce(round(CASE WHEN t_pre > 0 THEN n_pre * 100.0 / t_pre END, 1), 0.0) AS pre_share,
         coalesce(round(CASE WHEN t_post > 0 THEN n_post * 100.0 / t_post END, 1), 0.0) AS post_share
  FROM n, tot
), c AS (
  SELECT *, CASE WHEN pre_share <> 0 THEN round((post_share / pre_share - 1) * 100, 1) END AS pct_change
  FROM shares
)
SELECT *, CASE WHEN pct_change IS NULL THEN NULL WHEN abs(pct_change) < 10 THEN 'neutral'
               WHEN pct_change > 0 THEN 'up' ELSE 'down' END AS band
FROM c
