-- Counter resets per CPU series and the time of the first.
WITH s AS (
  SELECT DISTINCT ON (instance, job, cpu, mode, ts_ms) instance, job, cpu, mode, ts_ms, value
  FROM node_cpu_samples
),
d AS (
  SELECT *, lag(value) OVER (PARTITION BY instance, job, cpu, mode ORDER BY ts_ms) AS prev_value
  FROM s WHERE NOT (isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan')
)
SELECT instance, job, cpu, mode, count_if(value < prev_value) AS resets,
       min(CASE WHEN value < prev_value THEN ts_ms END) AS first_reset_ts_ms
FROM d GROUP BY instance, job, cpu, mode
