-- Type-2 customer history that opens a version only when (city, state) changes.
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
lagged AS (
  SELECT *, lag(sequence_num) OVER w AS prev_seq, lag(is_del) OVER w AS prev_del, lag(city) OVER w AS prev_city, lag(state) OVER w AS prev_state
  FROM reduced WINDOW w AS (PARTITION BY customer_id ORDER BY sequence_num)),
marked AS (
  SELECT *, CASE WHEN is_del OR prev_seq IS NULL OR prev_del OR city IS DISTINCT FROM prev_city OR state IS DISTINCT FROM prev_state THEN 1 ELSE 0 END AS seg_start
  FROM lagged),
numbered AS (
  SELECT *, sum(seg_start) OVER (PARTITION BY customer_id ORDER BY sequence_num ROWS UNBOUNDED PRECEDING) AS seg
  FROM marked),
segments AS (
  SELECT customer_id, seg, min(sequence_num) AS start_at, bool_or(is_del) AS is_del, min({'s': sequence_num, 'v': city}).v AS city, min({'s': sequence_num, 'v': state}).v AS state, max({'s': sequence_num, 'v': first_name}).v AS first_name, max({'s': sequence_num, 'v': last_name}).v AS last_name, max({'s': sequence_num, 'v': email}).v AS email
  FROM numbered GROUP BY customer_id, seg),
closed AS (
  SELECT *, lead(start_at) OVER (PARTITION BY customer_id ORDER BY start_at) AS end_at FROM segments)
SELECT customer_id, first_name, last_name, email, city, state, start_at AS __START_AT, end_at AS __END_AT
FROM closed WHERE NOT is_del
