-- One event per customer and sequence; ties prefer a delete, then the greatest payload.  The events are
-- cut into ranges of about equal size, so a customer with very many events spans several of them.
-- {events} are new events and the stored ones whose versions they may split or close; those have
-- their version's end in _stored.
SELECT *, spark_partition_id() AS event_range
FROM (SELECT /*+ REPARTITION_BY_RANGE(customer_id, sequence_num) */ *
      FROM (SELECT customer_id, sequence_num,
                   max(struct(operation <=> 'DELETE' AS is_delete, first_name, last_name, email, city, state,
                              operation, _stored)) AS w
            FROM {events}
            GROUP BY customer_id, sequence_num));

-- Silver, type 2: each event is a version that the customer's next event closes; deletes are not shown.
-- The next event of the last one in a range is the first of the following range, if it is the same customer's.
WITH range_starts AS (
  SELECT event_range, min(struct(customer_id, sequence_num)) AS first_event
  FROM {ordered_events} GROUP BY event_range),
followed AS (
  SELECT event_range, lead(first_event) OVER (ORDER BY event_range) AS following
  FROM range_starts),
closed AS (
  SELECT *, lead(sequence_num) OVER (PARTITION BY event_range, customer_id ORDER BY sequence_num) AS next_in_range
  FROM {ordered_events})
SELECT /*+ BROADCAST(f) */ e.customer_id, e.w.first_name, e.w.last_name, e.w.email, e.w.city, e.w.state,
       e.sequence_num AS __START_AT,
       coalesce(e.next_in_range,
                CASE WHEN f.following.customer_id = e.customer_id THEN f.following.sequence_num END) AS __END_AT,
       e.w.is_delete AS _is_delete,
       struct(e.w.operation, e.sequence_num) AS _rest, e.w._stored
FROM closed e JOIN followed f ON e.event_range = f.event_range;

-- Gold: business columns of the changed customers' last events; deleted ones leave it.
SELECT customer_id, first_name, last_name, email, city, state, _is_delete FROM {changes} WHERE __END_AT IS NULL;
