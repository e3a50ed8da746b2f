WITH b(classification_bucket) AS (VALUES ('Adherence'), ('Slide'))
SELECT b.classification_bucket, count(c.call_id) AS calls,
       100.0 * avg(CASE WHEN c.call_id IS NULL THEN NULL WHEN coalesce(c.gcv_on_first_pitch > 0, false) THEN 1.0 ELSE 0.0 END) AS first_pitch_cr,
       100.0 * avg(CASE WHEN c.call_id IS NULL THEN NULL WHEN coalesce(c.order_count > 0, false) THEN 1.0 ELSE 0.0 END) AS overall_cr,
       avg(c.gcv) AS gcv_per_call, avg(c.gcv_on_first_pitch) AS gcv_per_first_pitch
FROM b LEFT JOIN call_level c ON c.classification_bucket = b.classification_bucket
GROUP BY b.classification_bucket
