-- Runs in which the cumulative sum of a node's CPU use beyond 5 percent from its mean exceeds 200.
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
distances AS (
  SELECT instance, ts_ms, way, way * (cpu_utilisation - avg(cpu_utilisation) OVER (PARTITION BY instance, way)) - 5 AS excess
  FROM util, (VALUES (1), (-1)) AS w(way)
),
totals AS (SELECT *, sum(excess) OVER (PARTITION BY instance, way ORDER BY ts_ms) AS total FROM distances),
sums AS (SELECT *, least(0, min(total) OVER (PARTITION BY instance, way ORDER BY ts_ms)) AS lowest FROM totals),
above AS (SELECT *, total - lowest AS above FROM sums WHERE total > lowest),
runs AS (
  SELECT instance, way, lowest, min(ts_ms) AS start_ts_ms, min(CASE WHEN above > 200 THEN ts_ms END) AS detected_ts_ms, arg_max(ts_ms, above) AS end_ts_ms
  FROM above GROUP BY instance, way, lowest
)
SELECT r.instance, CASE r.way WHEN 1 THEN 'up' ELSE 'down' END AS direction, start_ts_ms, detected_ts_ms, end_ts_ms, avg(r.way * (d.excess + 5)) AS mean_shift
FROM runs r JOIN distances d ON d.instance = r.instance AND d.way = r.way AND d.ts_ms BETWEEN start_ts_ms AND end_ts_ms
WHERE detected_ts_ms IS NOT NULL
GROUP BY r.instance, r.way, start_ts_ms, detected_ts_ms, end_ts_ms
