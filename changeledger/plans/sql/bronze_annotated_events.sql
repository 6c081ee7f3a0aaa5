-- Every event with its bronze rule failures, by severity, in rule order.
WITH dup AS (
  SELECT customer_id, sequence_num FROM cdc_events
  WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
  GROUP BY customer_id, sequence_num HAVING count(*) > 1),
annotated AS (
  SELECT e.customer_id, e.first_name, e.last_name, e.email, e.city, e.state, e.operation, e.sequence_num,
    list_filter([
      CASE WHEN e.customer_id IS NULL OR e.customer_id = ''
           THEN {'name': 'customer_id_required', 'message': 'Column ''customer_id'' value is null or empty'} END,
      CASE WHEN e.operation NOT IN ('INSERT', 'UPDATE', 'DELETE')
           THEN {'name': 'operation_valid', 'message': 'operation must be INSERT, UPDATE or DELETE'} END,
      CASE WHEN e.sequence_num IS NULL
           THEN {'name': 'sequence_required', 'message': 'Column ''sequence_num'' value is null'} END,
      CASE WHEN d.customer_id IS NOT NULL
           THEN {'name': 'customer_sequence_unique',
                 'message': 'Value of columns [customer_id, sequence_num] is not unique'} END
    ], lambda x: x IS NOT NULL) AS _errors,
    list_filter([
      CASE WHEN NOT regexp_matches(e.email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')
           THEN {'name': 'email_format', 'message': 'Column ''email'' does not match pattern ''^[^@\s]+@[^@\s]+\.[^@\s]+\z'''} END
    ], lambda x: x IS NOT NULL) AS _warnings
  FROM cdc_events e
  LEFT JOIN dup d ON e.customer_id = d.customer_id AND e.sequence_num = d.sequence_num)
SELECT * FROM annotated
