-- Catalogue plans with their canonical supplier-plus-plan key.
SELECT plan_id, plan_name, supplier_name,
       regexp_replace(lower(trim(coalesce(supplier_name, '') || plan_name)),
                      '[ \t\n\x0B\f\r\-]+', '', 'g') AS plan_canonical_key
FROM plan_master WHERE plan_id IS NOT NULL
