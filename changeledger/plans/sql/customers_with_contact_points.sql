-- Customer versions cut at the bounds of the customer's contact versions, with the contact points valid in each piece.
WITH versions AS (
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
    SELECT *, lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS end_at FROM reduced)
  SELECT customer_id, first_name, last_name, email, city, state, sequence_num AS __START_AT, end_at AS __END_AT
  FROM closed WHERE NOT is_del),
contacts AS (
  SELECT customer_id, channel, address, epoch_us(__START_AT) * 100 AS starts, epoch_us(__END_AT) * 100 AS ends
  FROM (
  WITH contact AS (
      SELECT * EXCLUDE (rn) FROM (
        SELECT *, coalesce(op = 'D', false) AS is_del,
               row_number() OVER (PARTITION BY customer_id, channel, changed_at
                                  ORDER BY coalesce(op = 'D', false) DESC, address DESC NULLS LAST, verified DESC NULLS LAST,
                                           opt_in DESC NULLS LAST, tags DESC NULLS LAST, op DESC NULLS LAST) AS rn
        FROM contact_cdc WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL)
      WHERE rn = 1),
    closed AS (
      SELECT *, lead(changed_at) OVER (PARTITION BY customer_id, channel ORDER BY changed_at) AS end_at FROM contact)
    SELECT customer_id, channel, address, verified, opt_in, tags, changed_at AS __START_AT, end_at AS __END_AT
    FROM closed WHERE NOT is_del)),
cuts AS (
  SELECT customer_id, starts AS at FROM contacts UNION
  SELECT customer_id, ends FROM contacts WHERE ends IS NOT NULL UNION
  SELECT customer_id, __START_AT FROM versions),
pieces AS (
  SELECT v.* EXCLUDE (__START_AT, __END_AT), c.at AS starts,
         coalesce(lead(c.at) OVER (PARTITION BY v.customer_id, v.__START_AT ORDER BY c.at), v.__END_AT) AS ends
  FROM versions v JOIN cuts c ON v.customer_id = c.customer_id AND c.at >= v.__START_AT AND (v.__END_AT IS NULL OR c.at < v.__END_AT))
SELECT p.customer_id, p.first_name, p.last_name, p.email, p.city, p.state, p.starts AS __START_AT, p.ends AS __END_AT,
       coalesce(list({'channel': c.channel, 'address': c.address} ORDER BY c.channel) FILTER (c.channel IS NOT NULL), []) AS contact_points
FROM pieces p LEFT JOIN contacts c ON p.customer_id = c.customer_id AND c.starts <= p.starts AND (c.ends IS NULL OR c.ends > p.starts)
GROUP BY ALL
