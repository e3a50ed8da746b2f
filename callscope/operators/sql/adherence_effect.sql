-- Adherence against Slide calls, averaged over strata of agent tier and plan type.
WITH calls AS (
  SELECT agent_tier, top_recommended_plan_type, classification_bucket = 'Adherence' AS a,
         unnest([struct_pack(metric := 'overall_cr', v := CASE WHEN order_count > 0 THEN 100.0::DOUBLE ELSE 0 END),
                 struct_pack(metric := 'gcv_per_call', v := gcv), struct_pack(metric := 'points_per_call', v := points)],
                recursive := true)
  FROM call_level WHERE classification_bucket IN ('Adherence', 'Slide')
), strata AS (
  SELECT metric, agent_tier, top_recommended_plan_type, count(*) AS n,
         count(*) FILTER (WHERE a) AS na, count(*) FILTER (WHERE NOT a) AS ns,
         avg(v) FILTER (WHERE a) AS ma, avg(v) FILTER (WHERE NOT a) AS ms,
         var_samp(v) FILTER (WHERE a) AS va, var_samp(v) FILTER (WHERE NOT a) AS vs
  FROM calls GROUP BY 1, 2, 3 HAVING na >= 2 AND ns >= 2
), weighted AS (SELECT *, n / sum(n) OVER (PARTITION BY metric) AS w FROM strata),
metrics AS (SELECT unnest(['overall_cr', 'gcv_per_call', 'points_per_call']) AS metric)
SELECT m.metric, CAST(coalesce(sum(n), 0) AS BIGINT) AS calls, sum(w * ma) AS adherence_value,
       sum(w * ms) AS slide_value, sum(w * ma) - sum(w * ms) AS difference,
       sqrt(sum(w * w * (va / na + vs / ns))) AS std_error
FROM metrics m LEFT JOIN weighted USING (metric) GROUP BY 1
