-- Contact-point history per (customer, channel) with [changed_at, next change) intervals.
WITH contact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, coalesce(op = 'D', false) AS is_del,
           row_number() OVER (PARTITION BY customer_id, channel, changed_at
                              ORDER BY coalesce(op = 'D', false) DESC, address DESC NULLS LAST, verified DESC NULLS LAST,
                                       opt_in DESC NULLS LAST, tags DESC NULLS LAST, op DESC NULLS LAST) AS rn
    FROM contact_cdc WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL)
  WHERE rn = 1),
closed AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY customer_id, channel ORDER BY changed_at) AS end_at FROM contact)
SELECT customer_id, channel, address, verified, opt_in, tags, changed_at AS __START_AT, end_at AS __END_AT
FROM closed WHERE NOT is_del
