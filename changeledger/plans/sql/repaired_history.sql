-- The legacy type-2 dimension with one version per customer and start, each ending where the next one starts.
WITH unique_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, __START_AT
                                 ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                                          city DESC NULLS LAST, state DESC NULLS LAST, __END_AT DESC NULLS LAST) AS rn
    FROM dim_history WHERE customer_id <> '' AND __START_AT IS NOT NULL)
  WHERE rn = 1)
SELECT customer_id, first_name, last_name, email, city, state, __START_AT,
       least(CASE WHEN __END_AT > __START_AT THEN __END_AT END,
             lead(__START_AT) OVER (PARTITION BY customer_id ORDER BY __START_AT)) AS __END_AT
FROM unique_versions
