-- One sold product per selling call and the call's largest points value.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY call_id
                               ORDER BY product_id ASC NULLS LAST, product_name, order_id) AS rn
  FROM plan_orders WHERE call_id IS NOT NULL AND product_name IS NOT NULL
), pts AS (
  SELECT call_id, max(TRY_CAST(trim(points) AS DOUBLE)) AS sold_product_points
  FROM order_points WHERE call_id IS NOT NULL GROUP BY call_id
)
SELECT r.call_id,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         regexp_replace(lower(trim(r.product_name)), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'),
         '[ \t\n\x0B\f\r]+', ' ', 'g'),
         '[ \t\n\x0B\f\r]+prepay$', ''), '[ \t\n\x0B\f\r]+plan$', ''),
         '[ \t\n\x0B\f\r]+[0-9]+$', '') AS sold_product_canon_noterm,
       r.product_name AS sold_plan_name, r.supplier_name AS sold_partner_name,
       p.sold_product_points
FROM ranked r LEFT JOIN pts p ON r.call_id = p.call_id
WHERE r.rn = 1
