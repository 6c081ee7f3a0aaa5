-- Current customer state from the events that pass every bronze error rule.
WITH dup AS (
  SELECT customer_id, sequence_num FROM cdc_events
  WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
  GROUP BY customer_id, sequence_num HAVING count(*) > 1),
passed AS (
  SELECT e.* FROM cdc_events e
  WHERE e.customer_id IS NOT NULL AND e.customer_id <> '' AND e.sequence_num IS NOT NULL
    AND (e.operation IS NULL OR e.operation IN ('INSERT', 'UPDATE', 'DELETE'))
    AND NOT EXISTS (SELECT 1 FROM dup d WHERE d.customer_id = e.customer_id AND d.sequence_num = e.sequence_num)),
reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, first_name, last_name, email, city, state, operation, sequence_num,
           coalesce(operation = 'DELETE', false) AS is_del,
           row_number() OVER (PARTITION BY customer_id, sequence_num
                              ORDER BY coalesce(operation = 'DELETE', false) DESC, first_name DESC NULLS LAST,
                                       last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
                                       state DESC NULLS LAST, operation DESC NULLS LAST) AS rn
    FROM passed
    WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL)
  WHERE rn = 1),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sequence_num DESC) AS pos FROM reduced)
SELECT customer_id, first_name, last_name, email, city, state FROM latest WHERE pos = 1 AND NOT is_del
