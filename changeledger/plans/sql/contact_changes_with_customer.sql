-- Every contact change beside the customer version that was valid when it was made.
WITH reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, first_name, last_name, email, city, state, operation, sequence_num,
           coalesce(operation = 'DELETE', false) AS is_del,
           row_number() OVER (PARTITION BY customer_id, sequence_num
                              ORDER BY coalesce(operation = 'DELETE', false) DESC, first_name DESC NULLS LAST,
                                       last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
                                       state DESC NULLS LAST, operation DESC NULLS LAST) AS rn
    FROM cdc_events
    WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL)
  WHERE rn = 1),
versions AS (
  SELECT *, lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS end_at FROM reduced)
SELECT c.customer_id, c.channel, c.address, c.op, c.changed_at,
       v.first_name, v.last_name, v.email, v.city, v.state, v.sequence_num AS __START_AT
FROM contact_cdc c
LEFT JOIN versions v
  ON v.customer_id = c.customer_id AND NOT v.is_del AND v.sequence_num <= epoch_us(c.changed_at) * 100
 AND (v.end_at IS NULL OR v.end_at > epoch_us(c.changed_at) * 100)
