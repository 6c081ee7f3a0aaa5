-- INSERT, UPDATE and DELETE events between consecutive customer snapshots.
WITH snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT snapshot_date, customer_id, first_name, last_name, email, city, state,
           row_number() OVER (PARTITION BY snapshot_date, customer_id
                              ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                                       city DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM customer_snapshots WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
dates AS (
  SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM snap)),
older AS (
  SELECT s.* EXCLUDE (snapshot_date), d.next_date AS snapshot_date
  FROM snap s JOIN dates d USING (snapshot_date) WHERE d.next_date IS NOT NULL),
changes AS (
  SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
         CASE WHEN n.customer_id IS NULL THEN o.first_name ELSE n.first_name END AS first_name,
         CASE WHEN n.customer_id IS NULL THEN o.last_name ELSE n.last_name END AS last_name,
         CASE WHEN n.customer_id IS NULL THEN o.email ELSE n.email END AS email,
         CASE WHEN n.customer_id IS NULL THEN o.city ELSE n.city END AS city,
         CASE WHEN n.customer_id IS NULL THEN o.state ELSE n.state END AS state,
         CASE WHEN o.customer_id IS NULL THEN 'INSERT' WHEN n.customer_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END
           AS operation,
         coalesce(n.snapshot_date, o.snapshot_date) AS snapshot_date
  FROM snap n FULL OUTER JOIN older o ON n.customer_id = o.customer_id AND n.snapshot_date = o.snapshot_date
  WHERE o.customer_id IS NULL OR n.customer_id IS NULL
     OR n.first_name IS DISTINCT FROM o.first_name OR n.last_name IS DISTINCT FROM o.last_name
     OR n.email IS DISTINCT FROM o.email OR n.city IS DISTINCT FROM o.city OR n.state IS DISTINCT FROM o.state)
SELECT * FROM changes
