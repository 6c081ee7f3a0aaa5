-- Current contact point per (customer, channel): latest change wins; deleted keys absent.
WITH contact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, coalesce(op = 'D', false) AS is_del,
           row_number() OVER (PARTITION BY customer_id, channel, changed_at
                              ORDER BY coalesce(op = 'D', false) DESC, address DESC NULLS LAST, verified DESC NULLS LAST,
                                       opt_in DESC NULLS LAST, tags DESC NULLS LAST, op DESC NULLS LAST) AS rn
    FROM contact_cdc WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL)
  WHERE rn = 1),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, channel ORDER BY changed_at DESC) AS pos FROM contact)
SELECT customer_id, channel, address, verified, opt_in, tags FROM latest WHERE pos = 1 AND NOT is_del
