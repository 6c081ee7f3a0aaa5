-- Current customer state: per key the highest-sequence event after tie reduction; deleted keys absent.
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
latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sequence_num DESC) AS pos FROM reduced)
SELECT customer_id, first_name, last_name, email, city, state FROM latest WHERE pos = 1 AND NOT is_del
