-- Snapshot rows failing the stored snapshot_current rule set, with failures by severity in rule order.
WITH dup AS (
  SELECT snapshot_date, customer_id FROM customer_snapshots
  WHERE snapshot_date IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY snapshot_date, customer_id HAVING count(*) > 1),
annotated AS (
  SELECT s.snapshot_date, s.customer_id, s.first_name, s.last_name, s.email, s.city, s.state,
    list_filter([
      CASE WHEN s.customer_id IS NULL OR s.customer_id = ''
           THEN {'name': 'snapshot_customer_present', 'message': 'Column ''customer_id'' value is null or empty'} END,
      CASE WHEN d.customer_id IS NOT NULL
           THEN {'name': 'snapshot_key_unique',
                 'message': 'Value of columns [snapshot_date, customer_id] is not unique'} END
    ], lambda x: x IS NOT NULL) AS _errors,
    list_filter([
      CASE WHEN NOT regexp_matches(s.email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')
           THEN {'name': 'snapshot_email_shape',
                 'message': 'Column ''email'' does not match pattern ''^[^@\s]+@[^@\s]+\.[^@\s]+$'''} END,
      CASE WHEN NOT regexp_matches(s.state, '^[A-Z]{2}$')
           THEN {'name': 'snapshot_state_code', 'message': 'Column ''state'' does not match pattern ''^[A-Z]{2}$'''} END
    ], lambda x: x IS NOT NULL) AS _warnings
  FROM customer_snapshots s
  LEFT JOIN dup d ON s.snapshot_date = d.snapshot_date AND s.customer_id = d.customer_id)
SELECT * FROM annotated WHERE len(_errors) + len(_warnings) > 0
