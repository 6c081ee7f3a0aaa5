-- Events that landed after a newer event of the same customer, and the delay from its earliest landing.
WITH events AS (
  SELECT customer_id, sequence_num, min(arrived_at) AS landed
  FROM cdc_events WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
  GROUP BY customer_id, first_name, last_name, email, city, state, operation, sequence_num),
timed AS (
  SELECT landed, min(landed) OVER (PARTITION BY customer_id ORDER BY sequence_num
                                   RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ahead
  FROM events),
delays AS (
  SELECT CAST(landed AS DATE) AS arrival_day,
         CASE WHEN ahead < landed THEN epoch_us(landed) - epoch_us(ahead) END AS delay
  FROM timed)
SELECT arrival_day, count(*) AS landed_events, count(delay) AS late_events,
       CAST(sum(delay) AS DOUBLE) / count(delay) / 1e6 AS mean_delay_seconds, max(delay) / 1e6 AS max_delay_seconds
FROM delays GROUP BY arrival_day
