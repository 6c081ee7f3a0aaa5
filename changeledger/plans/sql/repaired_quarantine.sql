-- Events that break a bronze error rule, with operations repaired and copies counted once, checked again.
WITH repeated AS (
  SELECT customer_id, sequence_num FROM cdc_events
  WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
  GROUP BY customer_id, sequence_num HAVING count(*) > 1),
failed AS (
  SELECT e.* FROM cdc_events e LEFT JOIN repeated r ON e.customer_id = r.customer_id AND e.sequence_num = r.sequence_num
  WHERE coalesce(e.customer_id, '') = '' OR e.operation NOT IN ('INSERT', 'UPDATE', 'DELETE')
     OR e.sequence_num IS NULL OR r.customer_id IS NOT NULL),
repaired AS (
  SELECT customer_id, first_name, last_name, email, city, state,
         CASE WHEN regexp_full_match(operation, ' *[Ii][Nn][Ss][Ee][Rr][Tt] *') THEN 'INSERT'
              WHEN regexp_full_match(operation, ' *[Uu][Pp][Dd][Aa][Tt][Ee] *') THEN 'UPDATE'
              WHEN regexp_full_match(operation, ' *[Dd][Ee][Ll][Ee][Tt][Ee] *') THEN 'DELETE'
              ELSE operation END AS operation,
         sequence_num, count(*) AS copies
  FROM failed GROUP BY ALL),
checked AS (
  SELECT *, list_filter([
      CASE WHEN coalesce(customer_id, '') = '' THEN 'customer_id_required' END,
      CASE WHEN operation NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'operation_valid' END,
      CASE WHEN sequence_num IS NULL THEN 'sequence_required' END,
      CASE WHEN customer_id IS NOT NULL AND sequence_num IS NOT NULL
                AND count(*) OVER (PARTITION BY customer_id, sequence_num) > 1 THEN 'customer_sequence_unique' END
    ], lambda x: x IS NOT NULL) AS error_rules
  FROM repaired)
SELECT * EXCLUDE (error_rules), len(error_rules) = 0 AS released, error_rules FROM checked
