-- Steps between neighbours of ['Start', tiers..., 'Sale' or 'No Sale'].
WITH paths AS (
  SELECT list_concat(list_concat(['Start'], pitch_types_in_order),
                     [CASE WHEN order_count > 0 THEN 'Sale' ELSE 'No Sale' END]) AS path
  FROM call_level
), steps AS (
  SELECT path[i] AS from_step, path[i + 1] AS to_step
  FROM (SELECT path, unnest(range(1, len(path))) AS i FROM paths)
)
SELECT from_step, to_step, count(*) AS steps,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS pct
FROM steps GROUP BY 1, 2
