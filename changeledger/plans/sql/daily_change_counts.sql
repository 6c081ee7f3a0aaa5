-- Change events per UTC arrival day and delivered operation, with the number of landing files.
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, operation,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM cdc_events
GROUP BY ALL
