-- Legacy type-2 rows failing the stored history_versions rule set, with failures by severity in rule order.
WITH dup AS (
  SELECT customer_id, __START_AT FROM dim_history
  WHERE customer_id IS NOT NULL AND __START_AT IS NOT NULL
  GROUP BY customer_id, __START_AT HAVING count(*) > 1),
annotated AS (
  SELECT h.customer_id, h.first_name, h.last_name, h.email, h.city, h.state, h.__START_AT, h.__END_AT,
    list_filter([
      CASE WHEN h.customer_id IS NULL OR h.customer_id = ''
           THEN {'name': 'history_key_present', 'message': 'Column ''customer_id'' value is null or empty'} END,
      CASE WHEN h.__START_AT IS NULL
           THEN {'name': 'history_start_present', 'message': 'Column ''__START_AT'' value is null'} END,
      CASE WHEN NOT (h.__END_AT IS NULL OR h.__END_AT > h.__START_AT)
           THEN {'name': 'history_window_ordered', 'message': 'a version must end after it starts'} END,
      CASE WHEN d.customer_id IS NOT NULL
           THEN {'name': 'history_version_unique',
                 'message': 'Value of columns [customer_id, __START_AT] is not unique'} END
    ], lambda x: x IS NOT NULL) AS _errors,
    CAST([] AS STRUCT(name VARCHAR, message VARCHAR)[]) AS _warnings
  FROM dim_history h
  LEFT JOIN dup d ON h.customer_id = d.customer_id AND h.__START_AT = d.__START_AT)
SELECT * FROM annotated WHERE len(_errors) + len(_warnings) > 0
