-- (customer, sequence) pairs on two or more events, with row and distinct-event counts.
SELECT customer_id, sequence_num, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (first_name, last_name, email, city, state, operation)) AS BIGINT) AS distinct_events
FROM (SELECT customer_id, sequence_num,
             coalesce(first_name, chr(0)) AS first_name, coalesce(last_name, chr(0)) AS last_name,
             coalesce(email, chr(0)) AS email, coalesce(city, chr(0)) AS city, coalesce(state, chr(0)) AS state,
             coalesce(operation, chr(0)) AS operation
      FROM cdc_events WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL)
GROUP BY customer_id, sequence_num HAVING count(*) > 1
