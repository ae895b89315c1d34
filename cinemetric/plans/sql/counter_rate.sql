-- One-minute per-second rate of every CPU counter series every 15 s, resets handled, no extrapolation.
WITH s AS (
  SELECT DISTINCT ON (instance, job, cpu, mode, ts_ms) instance, job, cpu, mode, ts_ms, value
  FROM node_cpu_samples
),
d AS (
  SELECT *, lag(value) OVER w AS prev_value, lag(ts_ms) OVER w AS prev_ts
  FROM s WHERE NOT (isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan')
  WINDOW w AS (PARTITION BY instance, job, cpu, mode ORDER BY ts_ms)
),
g AS (
  SELECT *, unnest(range(CAST(ceil(ts_ms / 15000.0) AS BIGINT) * 15000, ts_ms + 60000, 15000)) AS t
  FROM d
),
rates AS (
  SELECT instance, job, cpu, mode, t AS ts_ms,
         sum(CASE WHEN prev_ts > t - 60000
                  THEN CASE WHEN value < prev_value THEN value ELSE value - prev_value END
                  ELSE 0 END) / ((max(ts_ms) - min(ts_ms)) / 1000.0) AS rate
  FROM g GROUP BY instance, job, cpu, mode, t HAVING count(*) >= 2
)
SELECT * FROM rates
