-- Strict email flag (NULL for NULL) and completeness flag on every event.
SELECT customer_id, first_name, last_name, email, city, state, operation, sequence_num,
       regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS is_valid_email,
       customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AS is_complete
FROM cdc_events
