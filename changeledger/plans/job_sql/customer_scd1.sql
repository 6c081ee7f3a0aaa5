-- Silver, type 1: per customer the highest-sequence event; ties prefer a delete, then the greatest payload.
-- {events} are a customer's new events and the one that won before, which has a value in _stored.
SELECT customer_id, w.first_name, w.last_name, w.email, w.city, w.state, w.is_delete AS _is_delete,
       struct(w.operation, w.sequence_num) AS _rest, w._stored
FROM (SELECT customer_id,
             max(struct(sequence_num, operation <=> 'DELETE' AS is_delete, first_name, last_name, email, city,
                        state, operation, _stored)) AS w
      FROM {events}
      GROUP BY customer_id);

-- Gold: the changed customers' business columns; deleted ones leave it.
SELECT customer_id, first_name, last_name, email, city, state, _is_delete FROM {changes};
