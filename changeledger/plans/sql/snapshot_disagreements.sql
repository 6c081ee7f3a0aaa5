-- Customers expected from the earliest snapshot and the feed, against each later snapshot.
WITH snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT snapshot_date, customer_id, first_name, last_name, email, city, state,
           row_number() OVER (PARTITION BY snapshot_date, customer_id
                              ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                                       city DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM customer_snapshots WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
dates AS (
  SELECT DISTINCT snapshot_date, (epoch_us(CAST(snapshot_date AS TIMESTAMP)) + 86400000000) * 100 AS day_end
  FROM snap WHERE snapshot_date > (SELECT min(snapshot_date) FROM snap)),
applied AS (
  SELECT d.snapshot_date, s.customer_id, s.first_name, s.last_name, s.email, s.city, s.state, NULL AS operation,
         NULL AS sequence_num, false AS is_del
  FROM dates d JOIN snap s ON s.snapshot_date = (SELECT min(snapshot_date) FROM snap)
  UNION ALL
  SELECT d.snapshot_date, e.customer_id, e.first_name, e.last_name, e.email, e.city, e.state, e.operation,
         e.sequence_num, coalesce(e.operation = 'DELETE', false)
  FROM dates d JOIN cdc_events e ON e.sequence_num < d.day_end
  WHERE e.customer_id IS NOT NULL),
expected AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, customer_id
                                 ORDER BY sequence_num DESC NULLS LAST, is_del DESC, first_name DESC NULLS LAST,
                                          last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
                                          state DESC NULLS LAST, operation DESC NULLS LAST) AS pos
    FROM applied)
  WHERE pos = 1 AND NOT is_del),
actual AS (
  SELECT * FROM snap WHERE snapshot_date IN (SELECT snapshot_date FROM dates)),
compared AS (
  SELECT coalesce(a.snapshot_date, e.snapshot_date) AS snapshot_date, coalesce(a.customer_id, e.customer_id) AS customer_id,
         CASE WHEN e.customer_id IS NULL THEN 'missing' WHEN a.customer_id IS NULL THEN 'extra' ELSE 'different' END AS status,
         CASE WHEN a.customer_id IS NULL OR e.customer_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
           CASE WHEN a.first_name IS DISTINCT FROM e.first_name THEN 'first_name' END,
           CASE WHEN a.last_name IS DISTINCT FROM e.last_name THEN 'last_name' END,
           CASE WHEN a.email IS DISTINCT FROM e.email THEN 'email' END,
           CASE WHEN a.city IS DISTINCT FROM e.city THEN 'city' END,
           CASE WHEN a.state IS DISTINCT FROM e.state THEN 'state' END], lambda name: name IS NOT NULL) END AS different_columns
  FROM actual a FULL OUTER JOIN expected e ON a.snapshot_date = e.snapshot_date AND a.customer_id = e.customer_id)
SELECT * FROM compared WHERE status <> 'different' OR len(different_columns) > 0
