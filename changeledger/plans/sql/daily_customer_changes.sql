-- Differences between the current customers of each delivery day and those of the delivery day before.
WITH events AS (
  SELECT *, CAST(min(arrived_at) OVER (PARTITION BY source_file) AS DATE) AS run_day,
         coalesce(operation = 'DELETE', false) AS is_del
  FROM cdc_events),
days AS (SELECT run_day, lead(run_day) OVER (ORDER BY run_day) AS next_day FROM (SELECT DISTINCT run_day FROM events)),
winners AS (
  SELECT customer_id, run_day, first_name, last_name, email, city, state, operation, sequence_num, is_del
  FROM events WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, run_day
    ORDER BY sequence_num DESC, is_del DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
             city DESC NULLS LAST, state DESC NULLS LAST, operation DESC NULLS LAST) = 1),
current AS (
  SELECT * EXCLUDE (is_del) FROM (
    SELECT d.run_day, d.next_day, w.customer_id, w.first_name, w.last_name, w.email, w.city, w.state, w.is_del
    FROM days d JOIN winners w ON w.run_day <= d.run_day
    QUALIFY row_number() OVER (PARTITION BY d.run_day, w.customer_id
      ORDER BY w.sequence_num DESC, w.is_del DESC, w.first_name DESC NULLS LAST, w.last_name DESC NULLS LAST,
               w.email DESC NULLS LAST, w.city DESC NULLS LAST, w.state DESC NULLS LAST, w.operation DESC NULLS LAST) = 1)
  WHERE NOT is_del),
older AS (SELECT * FROM current WHERE next_day IS NOT NULL)
SELECT coalesce(n.run_day, o.next_day) AS run_day,
       CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(n.customer_id, o.customer_id) AS customer_id,
       CASE WHEN n.customer_id IS NULL THEN o.first_name ELSE n.first_name END AS first_name,
       CASE WHEN n.customer_id IS NULL THEN o.last_name ELSE n.last_name END AS last_name,
       CASE WHEN n.customer_id IS NULL THEN o.email ELSE n.email END AS email,
       CASE WHEN n.customer_id IS NULL THEN o.city ELSE n.city END AS city,
       CASE WHEN n.customer_id IS NULL THEN o.state ELSE n.state END AS state
FROM current n FULL JOIN older o ON n.run_day = o.next_day AND n.customer_id = o.customer_id
WHERE (n.first_name, n.last_name, n.email, n.city, n.state, n.customer_id)
      IS DISTINCT FROM (o.first_name, o.last_name, o.email, o.city, o.state, o.customer_id)
