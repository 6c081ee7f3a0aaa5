-- Open rows of the legacy type-2 dimension, as stored.
SELECT customer_id, first_name, last_name, email, city, state FROM dim_history WHERE __END_AT IS NULL
