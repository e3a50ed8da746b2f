-- Call attributes per call (earliest record when a call is listed twice).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY call_id
                               ORDER BY call_start_ts NULLS FIRST, web_session_id NULLS FIRST,
                                        ivr_split_name NULLS FIRST, mover_switcher NULLS FIRST,
                                        talk_time_minutes NULLS FIRST) AS rn
  FROM call_records WHERE call_id IS NOT NULL
)
SELECT call_id,
       CASE WHEN web_session_id IS NULL THEN 'SERP' ELSE 'Site' END AS site_serp,
       CASE
         WHEN ivr_split_name IN ('natural_marketingbucket', 'natural_marketingbucket_serp') THEN 'Natural'
         WHEN ivr_split_name IN ('brandpartner_marketingbucket', 'brandpartner_marketingbucket_serp') THEN 'Brand-Partner'
         WHEN ivr_split_name IN ('generic_marketingbucket', 'generic_marketingbucket_serp') THEN 'Generic'
         WHEN ivr_split_name IN ('aggregator_marketingbucket', 'aggregator_marketingbucket_serp') THEN 'Aggregator'
         WHEN ivr_split_name IN ('competitor_marketingbucket', 'competitor_marketingbucket_serp') THEN 'Competitor'
         WHEN ivr_split_name IN ('dereg_utility_check', 'dereg_utility_check_serp') THEN 'Utility'
         WHEN ivr_split_name IN ('pmax_marketingbucket', 'pmax_marketingbucket_serp') THEN 'PMax'
         WHEN ivr_split_name IN ('nrg_bucket', 'nrg_bucket_serp') THEN 'NRG'
         ELSE 'Other Bucket'
       END AS marketing_bucket,
       mover_switcher, talk_time_minutes
FROM ranked WHERE rn = 1
