-- The CPU, memory and target-status panels as one long table.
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
ms AS (
  SELECT DISTINCT ON (namespace, pod, coalesce(container, ''), coalesce(image, ''), ts_ms)
         namespace, pod, coalesce(container, '') AS container, coalesce(image, '') AS image, ts_ms, value
  FROM container_memory_samples
),
mn AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY namespace, pod, container, image ORDER BY ts_ms) AS next_ts FROM ms
),
inst AS (
  SELECT namespace, pod, container, image, value,
         unnest(range(CAST(ceil(ts_ms / 15000.0) AS BIGINT) * 15000,
                      least(coalesce(next_ts, ts_ms + 300000), ts_ms + 300000), 15000)) AS ts_ms
  FROM mn WHERE NOT (isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan')
),
pod AS (
  SELECT pod, ts_ms, sum(value) / 1048576.0 AS memory_mib FROM inst
  WHERE namespace = 'monitoring' AND container <> '' AND image <> '' GROUP BY pod, ts_ms
),
s2 AS (
  SELECT DISTINCT ON (job, instance, ts_ms) job, instance, ts_ms, value FROM target_up_samples
),
n2 AS (SELECT *, lead(ts_ms) OVER (PARTITION BY job, instance ORDER BY ts_ms) AS next_ts FROM s2),
status AS (
  SELECT job, instance,
         unnest(range(CAST(ceil(ts_ms / 15000.0) AS BIGINT) * 15000,
                      least(coalesce(next_ts, ts_ms + 300000), ts_ms + 300000), 15000)) AS ts_ms,
         value AS up
  FROM n2 WHERE NOT (isnan(value) OR lower(CAST(value AS VARCHAR)) LIKE '%nan')
)
SELECT 'cpu' AS panel, instance AS series, ts_ms, cpu_utilisation AS value FROM util
UNION ALL SELECT 'memory', pod, ts_ms, memory_mib FROM pod
UNION ALL SELECT 'up', job || '/' || instance, ts_ms, up FROM status
