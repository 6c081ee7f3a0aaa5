-- Customers whose version is open at the end of each day, 8,640,000,000,000 sequence units long.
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
closed AS (
  SELECT *, lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS end_at FROM reduced),
history AS (SELECT state, sequence_num AS start_at, end_at FROM closed WHERE NOT is_del),
days AS (
  SELECT unnest(range((SELECT min(start_at) // 8640000000000 FROM history),
                      (SELECT max(start_at) // 8640000000000 + 1 FROM history))) AS day)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, state, count(*) AS customers
FROM days JOIN history ON start_at < (day + 1) * 8640000000000
                      AND (end_at IS NULL OR end_at >= (day + 1) * 8640000000000)
GROUP BY day, state
