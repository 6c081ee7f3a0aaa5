-- The legacy type-2 dimension with open versions closed by the feed, plus the feed's versions.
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
legacy AS (
  SELECT DISTINCT customer_id, first_name, last_name, email, city, state, __START_AT, __END_AT
  FROM dim_history WHERE customer_id IS NOT NULL AND __START_AT IS NOT NULL),
adjusted AS (
  SELECT l.customer_id, l.first_name, l.last_name, l.email, l.city, l.state, l.__START_AT,
         CASE WHEN l.__END_AT IS NULL
              THEN (SELECT min(r.sequence_num) FROM reduced r
                    WHERE r.customer_id = l.customer_id AND r.sequence_num > l.__START_AT)
              ELSE l.__END_AT END AS __END_AT
  FROM legacy l),
closed AS (
  SELECT *, lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS end_at FROM reduced)
SELECT * FROM adjusted
UNION ALL
SELECT customer_id, first_name, last_name, email, city, state, sequence_num, end_at FROM closed WHERE NOT is_del
