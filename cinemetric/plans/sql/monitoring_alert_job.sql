-- Runs of at least five minutes with CPU use above 60, or with a target down.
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
),
util AS (
  SELECT instance, ts_ms, 100 * (1 - avg(rate)) AS cpu_utilisation
  FROM rates WHERE mode = 'idle' GROUP BY instance, ts_ms
),
scrapes AS (
  SELECT DISTINCT ON (job, instance, ts_ms) job, instance, ts_ms, value FROM target_up_samples
),
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY job, instance ORDER BY ts_ms) AS next_ts FROM scrapes),
status AS (
  SELECT job, instance,
         unnest(range(CAST(ceil(ts_ms / 15000.0) AS BIGINT) * 15000,
                      least(coalesce(next_ts, ts_ms + 300000), ts_ms + 300000), 15000)) AS ts_ms,
         value AS up
  FROM n WHERE NOT (isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan')
),
down AS (SELECT job, instance, ts_ms FROM status WHERE up = 0),
held AS (
  SELECT 'cpu_high' AS alert, '' AS job, instance, ts_ms FROM util WHERE cpu_utilisation > 60
  UNION ALL SELECT 'target_down', job, instance, ts_ms FROM down
),
numbered AS (
  SELECT *, ts_ms // 15000 - row_number() OVER (PARTITION BY alert, job, instance ORDER BY ts_ms) AS run FROM held
)
SELECT alert, job, instance, min(ts_ms) AS start_ts_ms, min(ts_ms) + 300000 AS fired_ts_ms, max(ts_ms) AS end_ts_ms
FROM numbered GROUP BY alert, job, instance, run HAVING max(ts_ms) - min(ts_ms) >= 300000
