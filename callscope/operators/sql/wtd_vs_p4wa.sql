WITH m AS (SELECT max(call_date) AS data_max FROM call_level),
a AS (SELECT CASE WHEN data_max < current_date - 1 THEN data_max ELSE current_date - 1 END AS as_of FROM m),
d AS (SELECT as_of, CAST(date_trunc('week', as_of) AS DATE) AS wtd_start FROM a),
tagged AS (
  SELECT c.*, CASE WHEN c.call_date BETWEEN d.wtd_start AND d.as_of THEN 'w'
                   WHEN c.call_date BETWEEN d.wtd_start - INTERVAL 28 DAY AND d.wtd_start - INTERVAL 1 DAY THEN 'b' END AS win
  FROM call_level c, d
), agg AS (
  SELECT win, count(*) AS calls, 100.0 * avg(CASE WHEN coalesce(order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS overall_cr,
         100.0 * avg(CASE WHEN coalesce(gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) AS first_pitch_cr,
         avg(gcv) AS gcv_per_call, avg(gcv_on_first_pitch) AS gcv_per_first_pitch,
         avg(CASE WHEN order_count > 0 THEN gcv END) AS rpo, avg(points) AS points_per_call,
         100.0 * avg(adhered_call) AS adherence_rate
  FROM tagged WHERE win IS NOT NULL GROUP BY win
), wins(win) AS (VALUES ('w'), ('b')),
full_agg AS (SELECT wins.win, agg.* EXCLUDE (win) FROM wins LEFT JOIN agg USING (win)),
long AS (
  UNPIVOT (SELECT win, CAST(coalesce(calls, 0) AS DOUBLE) AS calls, overall_cr, first_pitch_cr, gcv_per_call,
                  gcv_per_first_pitch, rpo, points_per_call, adherence_rate FROM full_agg)
  ON calls, overall_cr, first_pitch_cr, gcv_per_call, gcv_per_first_pitch, rpo, points_per_call, adherence_rate
  INTO NAME metric VALUE v
), metrics(metric) AS (VALUES ('calls'), ('overall_cr'), ('first_pitch_cr'), ('gcv_per_call'),
                              ('gcv_per_first_pitch'), ('rpo'), ('points_per_call'), ('adherence_rate'))
SELECT m.metric,
       (SELECT v FROM long WHERE long.metric = m.metric AND win = 'w') AS wtd_value,
       (SELECT v FROM long WHERE long.metric = m.metric AND win = 'b') AS p4wa_value,
       CASE WHEN (SELECT v FROM long WHERE long.metric = m.metric AND win = 'b') <> 0
            THEN ((SELECT v FROM long WHERE long.metric = m.metric AND win = 'w')
                  / (SELECT v FROM long WHERE long.metric = m.metric AND win = 'b') - 1) * 100 END AS pct_delta,
       (SELECT wtd_start FROM d) AS wtd_start, (SELECT as_of FROM d) AS as_of
FROM metrics m
