-- Events whose operation is exactly INSERT, UPDATE or DELETE.
SELECT customer_id, first_name, last_name, email, city, state, operation, sequence_num
FROM cdc_events WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')
